-- First names with leading or trailing spaces.
SELECT cst_firstname FROM crm_cust_info WHERE cst_firstname != trim(cst_firstname, ' ')
