-- Silver customer ids that repeat or are NULL (empty when deduplication worked).
SELECT cst_id, count(*) AS row_count FROM ({silver_customers}) s GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
