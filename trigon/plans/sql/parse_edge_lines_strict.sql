-- Whether every line starts with two integers, the lines loaded, and the first line that does not.
WITH p AS (SELECT file_name, line_no, value, regexp_split_to_array(value, '[ \t\n\x0b\f\r]+') AS t FROM edge_lines),
bad AS (SELECT file_name, line_no, value FROM p
   WHERE NOT coalesce(regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
     AND try_cast(t[1] AS BIGINT) IS NOT NULL AND try_cast(t[2] AS BIGINT) IS NOT NULL, false)
   ORDER BY file_name, line_no LIMIT 1)
SELECT b.file_name IS NULL AS loaded, CASE WHEN b.file_name IS NULL THEN (SELECT count(*) FROM edge_lines) ELSE 0 END AS edges,
  b.file_name, b.line_no, b.value FROM (SELECT 1) LEFT JOIN bad b ON true
