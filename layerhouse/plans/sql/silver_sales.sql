-- Order lines: yyyyMMdd keys to dates, sales and price repaired from the original values.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // NULLIF(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
