-- Categories copied unchanged and stamped.
SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
