-- Lines ordered after shipping or after falling due, on the raw integer keys.
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
