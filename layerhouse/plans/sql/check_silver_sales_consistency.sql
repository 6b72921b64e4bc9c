-- Distinct silver (sales, price, quantity) triples still failing the consistency rule.
SELECT DISTINCT sls_sales, sls_price, sls_quantity FROM ({silver_sales}) s
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
