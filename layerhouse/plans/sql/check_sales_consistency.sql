-- Distinct lines whose sales, quantity and price disagree or are missing or not positive.
SELECT DISTINCT * FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
