-- Sales lines whose customer id matches no silver customer.
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id FROM crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({silver_customers}) c WHERE c.cst_id = s.sls_cust_id)
