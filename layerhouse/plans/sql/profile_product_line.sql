SELECT DISTINCT prd_line FROM crm_prd_info
