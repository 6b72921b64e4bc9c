-- Typed rows of every accepted data line of the PX_CAT_G1V2.csv extract files: exactly
-- 4 comma-separated fields (one trailing carriage return dropped), each converting to its type.
SELECT NULLIF(f[1], '') AS id,
       NULLIF(f[2], '') AS cat,
       NULLIF(f[3], '') AS subcat,
       NULLIF(f[4], '') AS maintenance
FROM (SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f
      FROM feed_lines WHERE suffix(file_name, '/source_erp/PX_CAT_G1V2.csv') AND line_no > 1) t
WHERE len(f) = 4
  AND length(f[1]) <= 50
  AND length(f[2]) <= 50
  AND length(f[3]) <= 50
  AND length(f[4]) <= 50
