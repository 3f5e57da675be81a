-- Valid lines as edges with their position in (file_name, line_no) order.
WITH p AS (SELECT *, regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS tr FROM edge_lines),
tk AS (SELECT *, string_split_regex(tr, '[ \t]+') AS toks FROM p),
v AS (SELECT *, CASE
    WHEN tr = '' THEN 'blank'
    WHEN len(toks) < 2 THEN 'too_few_tokens'
    WHEN NOT regexp_full_match(toks[1], '[+-]?[0-9]+') OR NOT regexp_full_match(toks[2], '[+-]?[0-9]+') THEN 'not_integer'
    WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL OR TRY_CAST(toks[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
  TRY_CAST(toks[1] AS BIGINT) AS src, TRY_CAST(toks[2] AS BIGINT) AS dst FROM tk),
o AS (SELECT *, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS seq FROM v)
SELECT file_name, line_no, seq, src, dst FROM o WHERE reason IS NULL
