-- Bronze rows whose number of copies a new delivery of the extract lines would change.
WITH sides AS (
  SELECT -1 AS n, 'crm_cust_info' AS t, list_value(*COLUMNS(*)) AS r FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info)
  UNION ALL SELECT 1, 'crm_cust_info', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM ({ingest_cust_info_csv}))
  UNION ALL SELECT -1, 'crm_prd_info', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info)
  UNION ALL SELECT 1, 'crm_prd_info', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM ({ingest_prd_info_csv}))
  UNION ALL SELECT -1, 'crm_sales_details', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details)
  UNION ALL SELECT 1, 'crm_sales_details', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM ({ingest_sales_details_csv}))
  UNION ALL SELECT -1, 'erp_cust_az12', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12)
  UNION ALL SELECT 1, 'erp_cust_az12', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM ({ingest_cust_az12_csv}))
  UNION ALL SELECT -1, 'erp_loc_a101', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc_a101)
  UNION ALL SELECT 1, 'erp_loc_a101', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM ({ingest_loc_a101_csv}))
  UNION ALL SELECT -1, 'erp_px_cat_g1v2', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2)
  UNION ALL SELECT 1, 'erp_px_cat_g1v2', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM ({ingest_px_cat_csv})))
SELECT t AS table_name, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change, r AS row_values, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM sides GROUP BY t, r HAVING sum(n) != 0
