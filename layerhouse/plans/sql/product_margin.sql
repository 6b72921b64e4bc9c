-- Each line costed with the last version that had started by its order date.
WITH lines AS (SELECT row_number() OVER () AS line, upper(rtrim(sls_prd_key, ' ')) AS code, * FROM ({silver_sales})),
     versions AS (SELECT upper(rtrim(substr(prd_key, 7), ' ')) AS vcode, prd_start_dt AS start, prd_id, coalesce(prd_cost, 0) AS unit
                  FROM crm_prd_info WHERE prd_start_dt IS NOT NULL),
     costs AS (SELECT line, unit FROM lines JOIN versions ON code = vcode AND CAST(start AS DATE) <= sls_order_dt
               QUALIFY row_number() OVER (PARTITION BY line ORDER BY start DESC, prd_id DESC NULLS LAST, unit DESC) = 1),
     priced AS (SELECT *, unit IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed
                FROM lines LEFT JOIN costs USING (line))
SELECT code AS product_code, CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS order_lines,
       count(*) FILTER (costed) AS costed_lines,
       sum(sls_sales) FILTER (costed) AS sales,
       sum(CAST(sls_quantity AS BIGINT) * unit) FILTER (costed) AS cost,
       sum(sls_sales - CAST(sls_quantity AS BIGINT) * unit) FILTER (costed) AS margin
FROM priced GROUP BY ALL
