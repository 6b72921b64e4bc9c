-- A customer's country: the only one that the locations of their newest rows name.
WITH newest AS (SELECT cst_id, upper(rtrim(cst_key, ' ')) AS k FROM crm_cust_info WHERE cst_id IS NOT NULL
                QUALIFY rank() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST) = 1),
     placed AS (SELECT cst_id, min(cntry) AS country
                FROM newest JOIN ({silver_locations}) l ON k = upper(rtrim(cid, ' ')) WHERE cntry != 'n/a'
                GROUP BY cst_id HAVING count(DISTINCT cntry) = 1)
SELECT coalesce(country, 'n/a') AS country, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
       count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_ord_num) AS orders,
       count(*) AS order_lines, coalesce(sum(sls_sales), 0) AS sales
FROM ({silver_sales}) s LEFT JOIN placed ON sls_cust_id = cst_id GROUP BY 1, 2
