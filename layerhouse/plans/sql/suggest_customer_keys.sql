-- ERP ids without a customer, with all customer keys that one typing error would explain.
WITH keys AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS k FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL),
     ids AS (SELECT DISTINCT 'erp_cust_az12' AS t, upper(rtrim(cid, ' ')) AS i FROM ({silver_demographics})
             UNION SELECT 'erp_loc_a101', upper(rtrim(cid, ' ')) FROM ({silver_locations})),
     orphans AS (SELECT t, i FROM ids WHERE i IS NOT NULL AND i NOT IN (SELECT k FROM keys)),
     pairs AS (SELECT DISTINCT i, k FROM orphans JOIN keys ON abs(length(i) - length(k)) <= 1 AND levenshtein(i, k) = 1)
SELECT t AS table_name, i AS cid, k AS cst_key, count(k) OVER (PARTITION BY t, i) AS candidates FROM orphans LEFT JOIN pairs USING (i)
