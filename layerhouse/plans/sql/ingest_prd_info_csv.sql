-- Typed rows of every accepted data line of the prd_info.csv extract files: exactly
-- 7 comma-separated fields (one trailing carriage return dropped), each converting to its type.
SELECT CASE WHEN f[1] != '' THEN try_cast(trim(f[1], ' ') AS BIGINT) END AS prd_id,
       NULLIF(f[2], '') AS prd_key,
       NULLIF(f[3], '') AS prd_nm,
       CASE WHEN f[4] != '' THEN try_cast(trim(f[4], ' ') AS INTEGER) END AS prd_cost,
       NULLIF(f[5], '') AS prd_line,
       CASE WHEN f[6] != '' THEN try_cast(f[6] AS TIMESTAMP) END AS prd_start_dt,
       CASE WHEN f[7] != '' THEN try_cast(f[7] AS TIMESTAMP) END AS prd_end_dt
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f
      FROM feed_lines WHERE suffix(file_name, '/source_crm/prd_info.csv') AND line_no > 1) t
WHERE len(f) = 7
  AND (f[1] = '' OR (regexp_full_match(f[1], ' *-?[0-9]+ *') AND try_cast(trim(f[1], ' ') AS BIGINT) IS NOT NULL))
  AND length(f[2]) <= 50
  AND length(f[3]) <= 50
  AND (f[4] = '' OR (regexp_full_match(f[4], ' *-?[0-9]+ *') AND try_cast(trim(f[4], ' ') AS INTEGER) IS NOT NULL))
  AND length(f[5]) <= 50
  AND (f[6] = '' OR (regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND try_cast(f[6] AS TIMESTAMP) IS NOT NULL))
  AND (f[7] = '' OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND try_cast(f[7] AS TIMESTAMP) IS NOT NULL))
