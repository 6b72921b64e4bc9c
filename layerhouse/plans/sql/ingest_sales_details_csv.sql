-- Typed rows of every accepted data line of the sales_details.csv extract files: exactly
-- 9 comma-separated fields (one trailing carriage return dropped), each converting to its type.
SELECT NULLIF(f[1], '') AS sls_ord_num,
       NULLIF(f[2], '') AS sls_prd_key,
       CASE WHEN f[3] != '' THEN try_cast(trim(f[3], ' ') AS BIGINT) END AS sls_cust_id,
       CASE WHEN f[4] != '' THEN try_cast(trim(f[4], ' ') AS INTEGER) END AS sls_order_dt,
       CASE WHEN f[5] != '' THEN try_cast(trim(f[5], ' ') AS INTEGER) END AS sls_ship_dt,
       CASE WHEN f[6] != '' THEN try_cast(trim(f[6], ' ') AS INTEGER) END AS sls_due_dt,
       CASE WHEN f[7] != '' THEN try_cast(trim(f[7], ' ') AS INTEGER) END AS sls_sales,
       CASE WHEN f[8] != '' THEN try_cast(trim(f[8], ' ') AS INTEGER) END AS sls_quantity,
       CASE WHEN f[9] != '' THEN try_cast(trim(f[9], ' ') AS INTEGER) END AS sls_price
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f
      FROM feed_lines WHERE suffix(file_name, '/source_crm/sales_details.csv') AND line_no > 1) t
WHERE len(f) = 9
  AND length(f[1]) <= 50
  AND length(f[2]) <= 50
  AND (f[3] = '' OR (regexp_full_match(f[3], ' *-?[0-9]+ *') AND try_cast(trim(f[3], ' ') AS BIGINT) IS NOT NULL))
  AND (f[4] = '' OR (regexp_full_match(f[4], ' *-?[0-9]+ *') AND try_cast(trim(f[4], ' ') AS INTEGER) IS NOT NULL))
  AND (f[5] = '' OR (regexp_full_match(f[5], ' *-?[0-9]+ *') AND try_cast(trim(f[5], ' ') AS INTEGER) IS NOT NULL))
  AND (f[6] = '' OR (regexp_full_match(f[6], ' *-?[0-9]+ *') AND try_cast(trim(f[6], ' ') AS INTEGER) IS NOT NULL))
  AND (f[7] = '' OR (regexp_full_match(f[7], ' *-?[0-9]+ *') AND try_cast(trim(f[7], ' ') AS INTEGER) IS NOT NULL))
  AND (f[8] = '' OR (regexp_full_match(f[8], ' *-?[0-9]+ *') AND try_cast(trim(f[8], ' ') AS INTEGER) IS NOT NULL))
  AND (f[9] = '' OR (regexp_full_match(f[9], ' *-?[0-9]+ *') AND try_cast(trim(f[9], ' ') AS INTEGER) IS NOT NULL))
