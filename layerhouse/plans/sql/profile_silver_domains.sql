-- Distinct values of the standardised silver columns.
SELECT DISTINCT 'prd_line' AS column_name, prd_line AS value FROM ({silver_products}) p
UNION ALL
SELECT DISTINCT 'gen', gen FROM ({silver_demographics}) d
UNION ALL
SELECT DISTINCT 'cntry', cntry FROM ({silver_locations}) l
