SELECT DISTINCT gen FROM erp_cust_az12
