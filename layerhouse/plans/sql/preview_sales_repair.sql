-- Distinct before-and-after sales and price of failing lines.
SELECT DISTINCT sls_sales AS sls_sales_raw, sls_price AS sls_price_raw,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales_clean,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // NULLIF(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price_clean,
       sls_quantity
FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
