SELECT DISTINCT cntry FROM erp_loc_a101
