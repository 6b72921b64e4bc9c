-- Pairs of silver columns of which one holds at least 80 % of the other's values, repeats counted.
WITH customers AS (SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
                          CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'MARRIED' WHEN 'S' THEN 'SINGLE' ELSE 'n/a' END AS cst_marital_status,
                          CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE 'n/a' END AS cst_gender
                   FROM crm_cust_info WHERE cst_id IS NOT NULL),
     products AS ({silver_products}), sales AS ({silver_sales}), demographics AS ({silver_demographics}), locations AS ({silver_locations}),
     held AS (
       SELECT 'crm_cust_info' AS t, c, v FROM (UNPIVOT customers ON cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gender INTO NAME c VALUE v)
       UNION ALL SELECT 'crm_prd_info', c, v FROM (UNPIVOT products ON cat_id, prd_key, prd_nm, prd_line INTO NAME c VALUE v)
       UNION ALL SELECT 'crm_sales_details', c, v FROM (UNPIVOT sales ON sls_ord_num, sls_prd_key INTO NAME c VALUE v)
       UNION ALL SELECT 'erp_cust_az12', c, v FROM (UNPIVOT demographics ON cid, gen INTO NAME c VALUE v)
       UNION ALL SELECT 'erp_loc_a101', c, v FROM (UNPIVOT locations ON cid, cntry INTO NAME c VALUE v)
       UNION ALL SELECT 'erp_px_cat_g1v2', c, v FROM (UNPIVOT erp_px_cat_g1v2 ON id, cat, subcat, maintenance INTO NAME c VALUE v)
       UNION ALL SELECT 'crm_cust_info', 'cst_id', 'number ' || cst_id FROM customers
       UNION ALL SELECT 'crm_prd_info', 'prd_id', 'number ' || prd_id FROM products WHERE prd_id IS NOT NULL
       UNION ALL SELECT 'crm_sales_details', 'sls_cust_id', 'number ' || sls_cust_id FROM sales WHERE sls_cust_id IS NOT NULL),
     counted AS (SELECT t, c, v, count(*) AS n FROM held GROUP BY t, c, v),
     totals AS (SELECT t, c, sum(n) AS total FROM counted GROUP BY t, c),
     pairs AS (SELECT a.t, a.c, b.t AS t2, b.c AS c2, sum(a.n) AS matched
               FROM counted a JOIN counted b ON a.v = b.v AND (a.t, a.c) != (b.t, b.c) GROUP BY ALL)
SELECT t AS from_table, c AS from_column, t2 AS to_table, c2 AS to_column, CAST(matched / total AS DOUBLE) AS share,
       CAST(total - matched AS BIGINT) AS unmatched
FROM pairs JOIN totals USING (t, c) WHERE matched / total >= 0.8
