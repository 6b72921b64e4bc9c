-- Active customers of each first-order month, by months since then.
WITH active AS (SELECT DISTINCT sls_cust_id AS id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
                FROM ({silver_sales}) WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
     first AS (SELECT id, min(m) AS cohort FROM active GROUP BY id),
     size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT cohort AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_after,
       count(*) AS customers, any_value(n) AS cohort_size, count(*) / any_value(n) AS retention
FROM active JOIN first USING (id) JOIN size USING (cohort) GROUP BY cohort, m
