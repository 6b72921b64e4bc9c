-- Product names with leading or trailing spaces.
SELECT prd_nm FROM crm_prd_info WHERE prd_nm != trim(prd_nm, ' ')
