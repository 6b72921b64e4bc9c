-- Demographics: NAS prefix (any case) removed once, future birthdates nulled, gender folded.
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > TIMESTAMP '2026-01-01 00:00:00' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
