-- Typed rows of every accepted data line of the LOC_A101.csv extract files: exactly
-- 2 comma-separated fields (one trailing carriage return dropped), each converting to its type.
SELECT NULLIF(f[1], '') AS cid,
       NULLIF(f[2], '') AS cntry
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f
      FROM feed_lines WHERE suffix(file_name, '/source_erp/LOC_A101.csv') AND line_no > 1) t
WHERE len(f) = 2
  AND length(f[1]) <= 50
  AND length(f[2]) <= 50
