-- Silver demographic rows with a birthdate after the run's clock.
SELECT * FROM ({silver_demographics}) s WHERE bdate > TIMESTAMP '2026-01-01 00:00:00'
