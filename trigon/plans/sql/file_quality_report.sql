-- Per file: lines, valid and invalid lines, self-loops, repeated pairs.
WITH p AS (SELECT *, regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS tr FROM edge_lines),
tk AS (SELECT *, string_split_regex(tr, '[ \t]+') AS toks FROM p),
v AS (SELECT *, CASE
    WHEN tr = '' THEN 'blank'
    WHEN len(toks) < 2 THEN 'too_few_tokens'
    WHEN NOT regexp_full_match(toks[1], '[+-]?[0-9]+') OR NOT regexp_full_match(toks[2], '[+-]?[0-9]+') THEN 'not_integer'
    WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL OR TRY_CAST(toks[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
  TRY_CAST(toks[1] AS BIGINT) AS src, TRY_CAST(toks[2] AS BIGINT) AS dst FROM tk),
pr AS (SELECT file_name, least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n FROM v
       WHERE reason IS NULL AND src <> dst GROUP BY 1, 2, 3),
rep AS (SELECT file_name, sum(n - 1) AS r FROM pr GROUP BY 1)
SELECT file_name, min(file_time) AS file_time, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS invalid_lines,
       count(*) FILTER (WHERE reason IS NULL AND src = dst)::BIGINT AS self_loops,
       coalesce(any_value(rep.r), 0)::BIGINT AS repeated_edges
FROM v LEFT JOIN rep USING (file_name) GROUP BY file_name
