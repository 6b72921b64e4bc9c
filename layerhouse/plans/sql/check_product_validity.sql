-- Silver product versions whose validity ends before it starts.
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM ({silver_products}) p WHERE prd_end_dt < prd_start_dt
