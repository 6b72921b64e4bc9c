-- Location ids without hyphens that match no silver customer key (trailing spaces ignored).
SELECT replace(l.cid, '-', '') AS cid FROM erp_loc_a101 l
WHERE l.cid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({silver_customers}) c WHERE rtrim(c.cst_key, ' ') = rtrim(replace(l.cid, '-', ''), ' '))
