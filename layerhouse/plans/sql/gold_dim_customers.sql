-- Customer dimension: silver customers with the latest ERP birthdate and a known gender and
-- country (the greatest) per id, compared without trailing spaces.
WITH demo AS (
  SELECT rtrim(cid, ' ') AS k, max(bdate) AS bdate, max(nullif(gen, 'n/a')) AS gen
  FROM ({silver_demographics}) d GROUP BY rtrim(cid, ' ')),
loc AS (SELECT rtrim(cid, ' ') AS k, max(nullif(cntry, 'n/a')) AS cntry FROM ({silver_locations}) l GROUP BY rtrim(cid, ' '))
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, coalesce(loc.cntry, 'n/a') AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gender != 'n/a' THEN upper(substr(c.cst_gender, 1, 1)) || lower(substr(c.cst_gender, 2))
            ELSE coalesce(demo.gen, 'n/a') END AS gender,
       demo.bdate AS birthdate, c.cst_create_date AS create_date
FROM ({silver_customers}) c
LEFT JOIN demo ON demo.k = rtrim(c.cst_key, ' ')
LEFT JOIN loc ON loc.k = rtrim(c.cst_key, ' ')
