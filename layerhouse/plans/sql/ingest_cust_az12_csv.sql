-- Typed rows of every accepted data line of the CUST_AZ12.csv extract files: exactly
-- 3 comma-separated fields (one trailing carriage return dropped), each converting to its type.
SELECT NULLIF(f[1], '') AS cid,
       CASE WHEN f[2] != '' THEN try_cast(f[2] AS DATE) END AS bdate,
       NULLIF(f[3], '') AS gen
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f
      FROM feed_lines WHERE suffix(file_name, '/source_erp/CUST_AZ12.csv') AND line_no > 1) t
WHERE len(f) = 3
  AND length(f[1]) <= 50
  AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[2] AS DATE) IS NOT NULL))
  AND length(f[3]) <= 50
