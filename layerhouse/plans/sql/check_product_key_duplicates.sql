-- Product version ids that repeat or are NULL, with row counts.
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
