-- Product dimension: the last open version of each product with one category row (greatest) per category id.
WITH cats AS (
  SELECT k, cat, subcat, maintenance FROM (
    SELECT rtrim(id, ' ') AS k, cat, subcat, maintenance,
           row_number() OVER (PARTITION BY rtrim(id, ' ')
                              ORDER BY cat DESC NULLS LAST, subcat DESC NULLS LAST, maintenance DESC NULLS LAST) AS rn
    FROM erp_px_cat_g1v2) t WHERE rn = 1)
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
       cats.cat AS category, cats.subcat AS subcategory, cats.maintenance, p.prd_cost AS cost,
       p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM (SELECT *, row_number() OVER (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                                   prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST, prd_line DESC NULLS LAST) AS latest
      FROM ({silver_products}) v WHERE prd_end_dt IS NULL) p
LEFT JOIN cats ON cats.k = rtrim(p.cat_id, ' ')
WHERE p.latest = 1
