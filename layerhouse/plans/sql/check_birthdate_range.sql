-- Birthdates before 1924-01-01 or after the run's clock.
SELECT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > TIMESTAMP '2026-01-01 00:00:00'
