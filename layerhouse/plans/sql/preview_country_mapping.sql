-- Distinct cleaned ids with raw and mapped country.
SELECT DISTINCT replace(cid, '-', '') AS cid_clean, cntry AS cntry_raw,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry_clean
FROM erp_loc_a101
