-- Category ids that no silver product uses (trailing spaces ignored).
SELECT g.id FROM erp_px_cat_g1v2 g
WHERE g.id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({silver_products}) p WHERE rtrim(p.cat_id, ' ') = rtrim(g.id, ' '))
