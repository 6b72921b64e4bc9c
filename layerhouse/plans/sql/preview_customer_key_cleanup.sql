-- Every demographic row's id before and after prefix removal.
SELECT cid AS cid_raw, CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid_clean, bdate, gen
FROM erp_cust_az12
