-- Valid lines, edges, vertices and triangles of the parsed files.
WITH p AS (SELECT *, regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS tr FROM edge_lines),
tk AS (SELECT *, string_split_regex(tr, '[ \t]+') AS toks FROM p),
v AS (SELECT *, CASE
    WHEN tr = '' THEN 'blank'
    WHEN len(toks) < 2 THEN 'too_few_tokens'
    WHEN NOT regexp_full_match(toks[1], '[+-]?[0-9]+') OR NOT regexp_full_match(toks[2], '[+-]?[0-9]+') THEN 'not_integer'
    WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL OR TRY_CAST(toks[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
  TRY_CAST(toks[1] AS BIGINT) AS src, TRY_CAST(toks[2] AS BIGINT) AS dst FROM tk), e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM v WHERE reason IS NULL AND src <> dst),
vx AS (SELECT DISTINCT x FROM (SELECT src AS x FROM v WHERE reason IS NULL UNION ALL SELECT dst FROM v WHERE reason IS NULL))
SELECT (SELECT count(*) FROM v WHERE reason IS NULL)::BIGINT AS valid_lines, (SELECT count(*) FROM e)::BIGINT AS edges,
       (SELECT count(*) FROM vx)::BIGINT AS vertices,
       (SELECT count(*) FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst)::BIGINT AS triangles
