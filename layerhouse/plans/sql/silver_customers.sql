-- One current row per customer id: newest create date (NULL oldest), ties settled by the
-- remaining columns, largest first; names trimmed of spaces, codes decoded.
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'MARRIED' WHEN 'S' THEN 'SINGLE' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE 'n/a' END AS cst_gender,
       cst_create_date,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
               cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gender DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
