-- Customers, order lines and sales per country, category and month, with all subtotals.
WITH newest AS (SELECT cst_id, upper(rtrim(cst_key, ' ')) AS k FROM crm_cust_info WHERE cst_id IS NOT NULL
                QUALIFY rank() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST) = 1),
     placed AS (SELECT cst_id, min(cntry) AS country
                FROM newest JOIN ({silver_locations}) l ON k = upper(rtrim(cid, ' ')) WHERE cntry != 'n/a'
                GROUP BY cst_id HAVING count(DISTINCT cntry) = 1),
     versions AS (SELECT upper(rtrim(substr(prd_key, 7), ' ')) AS p, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info
                  QUALIFY rank() OVER (PARTITION BY p ORDER BY prd_start_dt DESC NULLS LAST) = 1),
     named AS (SELECT p, min(trim(cat, ' ')) AS category FROM versions JOIN erp_px_cat_g1v2 ON id = cat_id
               WHERE trim(cat, ' ') != '' GROUP BY p HAVING count(DISTINCT trim(cat, ' ')) = 1),
     lines AS (SELECT coalesce(placed.country, 'n/a') AS country, coalesce(named.category, 'n/a') AS category,
                      CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, sls_cust_id, sls_sales
               FROM ({silver_sales}) s LEFT JOIN placed ON sls_cust_id = cst_id LEFT JOIN named ON p = upper(rtrim(sls_prd_key, ' ')))
SELECT country, category, order_month, grouping(order_month) = 1 AS all_months, count(DISTINCT sls_cust_id) AS customers,
       count(*) AS order_lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales
FROM lines GROUP BY CUBE (country, category, order_month)
