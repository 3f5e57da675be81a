-- The estimator over all parsed files, M = 400,000, seed 42.
WITH p AS (SELECT *, regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS tr FROM edge_lines),
tk AS (SELECT *, string_split_regex(tr, '[ \t]+') AS toks FROM p),
v AS (SELECT *, CASE
    WHEN tr = '' THEN 'blank'
    WHEN len(toks) < 2 THEN 'too_few_tokens'
    WHEN NOT regexp_full_match(toks[1], '[+-]?[0-9]+') OR NOT regexp_full_match(toks[2], '[+-]?[0-9]+') THEN 'not_integer'
    WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL OR TRY_CAST(toks[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
  TRY_CAST(toks[1] AS BIGINT) AS src, TRY_CAST(toks[2] AS BIGINT) AS dst FROM tk), e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM v WHERE reason IS NULL AND src <> dst),
s AS (SELECT src, dst FROM e ORDER BY ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 15))::BIGINT, src, dst LIMIT 400000),
t AS (SELECT count(*)::DOUBLE AS t FROM e),
tau AS (SELECT count(*) AS n FROM s x JOIN s y ON x.dst = y.src JOIN s z ON z.src = x.src AND z.dst = y.dst),
xi AS (SELECT greatest(1.0, (t / 400000.0) * ((t - 1) / 399999.0) * ((t - 2) / 399998.0)) AS xi, t FROM t)
SELECT t::BIGINT AS total_edges, least(t, 400000)::BIGINT AS sample_edges, n::BIGINT AS sample_triangles,
       xi, round(xi * n)::BIGINT AS estimate FROM xi, tau
