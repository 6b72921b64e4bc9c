-- Sales lines whose product key matches no silver product code (trailing spaces ignored).
SELECT s.sls_ord_num, s.sls_prd_key FROM crm_sales_details s
WHERE s.sls_prd_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({silver_products}) p WHERE rtrim(p.prd_key, ' ') = rtrim(s.sls_prd_key, ' '))
