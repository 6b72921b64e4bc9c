-- Each customer's unbroken series of order dates at most 30 days apart.
WITH lines AS (SELECT *, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
               FROM ({silver_sales}) WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
     numbered AS (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS session FROM lines)
SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS session_start, max(sls_order_dt) AS session_end,
       count(DISTINCT sls_ord_num) AS orders, count(*) AS order_lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales
FROM numbered GROUP BY sls_cust_id, session
