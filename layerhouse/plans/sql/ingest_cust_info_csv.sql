-- Typed rows of every accepted data line of the cust_info.csv extract files: exactly
-- 7 comma-separated fields (one trailing carriage return dropped), each converting to its type.
SELECT CASE WHEN f[1] != '' THEN try_cast(trim(f[1], ' ') AS BIGINT) END AS cst_id,
       NULLIF(f[2], '') AS cst_key,
       NULLIF(f[3], '') AS cst_firstname,
       NULLIF(f[4], '') AS cst_lastname,
       NULLIF(f[5], '') AS cst_marital_status,
       NULLIF(f[6], '') AS cst_gender,
       CASE WHEN f[7] != '' THEN try_cast(f[7] AS DATE) END AS cst_create_date
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f
      FROM feed_lines WHERE suffix(file_name, '/source_crm/cust_info.csv') AND line_no > 1) t
WHERE len(f) = 7
  AND (f[1] = '' OR (regexp_full_match(f[1], ' *-?[0-9]+ *') AND try_cast(trim(f[1], ' ') AS BIGINT) IS NOT NULL))
  AND length(f[2]) <= 50
  AND length(f[3]) <= 50
  AND length(f[4]) <= 50
  AND length(f[5]) <= 50
  AND length(f[6]) <= 50
  AND (f[7] = '' OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[7] AS DATE) IS NOT NULL))
