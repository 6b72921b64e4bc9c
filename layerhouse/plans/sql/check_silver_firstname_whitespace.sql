-- Silver first names with leading or trailing spaces.
SELECT cst_firstname FROM ({silver_customers}) s WHERE cst_firstname != trim(cst_firstname, ' ')
