-- Locations: hyphens removed from ids, country codes (any case) mapped to names.
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
