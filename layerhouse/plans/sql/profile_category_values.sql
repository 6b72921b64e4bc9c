-- Distinct category and maintenance values, NULL once per column.
SELECT DISTINCT 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
UNION ALL
SELECT DISTINCT 'maintenance', maintenance FROM erp_px_cat_g1v2
