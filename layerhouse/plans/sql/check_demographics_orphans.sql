-- Demographic ids without the NAS prefix that match no silver customer key.
SELECT d.cid FROM ({silver_demographics}) d
WHERE d.cid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({silver_customers}) c WHERE rtrim(c.cst_key, ' ') = rtrim(d.cid, ' '))
