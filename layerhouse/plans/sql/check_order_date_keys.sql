-- Order-date keys that are not positive or not eight characters long; 0 shown as NULL.
SELECT NULLIF(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) != 8
