SELECT DISTINCT cst_gender FROM crm_cust_info
