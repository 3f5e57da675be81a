-- One batch per file in (file_time, file_name) order, M = 400,000, seed 42.
WITH p AS (SELECT *, regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS tr FROM edge_lines),
tk AS (SELECT *, string_split_regex(tr, '[ \t]+') AS toks FROM p),
v AS (SELECT *, CASE
    WHEN tr = '' THEN 'blank'
    WHEN len(toks) < 2 THEN 'too_few_tokens'
    WHEN NOT regexp_full_match(toks[1], '[+-]?[0-9]+') OR NOT regexp_full_match(toks[2], '[+-]?[0-9]+') THEN 'not_integer'
    WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL OR TRY_CAST(toks[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
  TRY_CAST(toks[1] AS BIGINT) AS src, TRY_CAST(toks[2] AS BIGINT) AS dst FROM tk),
f AS (SELECT file_name, (row_number() OVER (ORDER BY min(file_time), file_name) - 1)::BIGINT AS batch_id FROM edge_lines GROUP BY 1),
e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(f.batch_id) AS batch_id FROM v JOIN f USING (file_name)
      WHERE reason IS NULL AND src <> dst GROUP BY 1, 2),
k AS (SELECT *, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 15))::BIGINT AS h FROM e),
nb AS (SELECT batch_id AS pb, count(*) AS batch_edges FROM e GROUP BY 1),
sz AS (SELECT pb, batch_edges, sum(batch_edges) OVER (ORDER BY pb) AS t FROM nb),
pre AS (SELECT nb.pb, k.src, k.dst, k.h FROM nb JOIN k ON k.batch_id <= nb.pb),
s AS (SELECT pb, src, dst FROM (SELECT *, row_number() OVER (PARTITION BY pb ORDER BY h, src, dst) AS rn FROM pre) WHERE rn <= 400000),
tau AS (SELECT x.pb, count(*) AS n FROM s x JOIN s y ON x.pb = y.pb AND x.dst = y.src
        JOIN s z ON z.pb = x.pb AND z.src = x.src AND z.dst = y.dst GROUP BY 1),
xi AS (SELECT *, greatest(1.0, (t::DOUBLE / 400000.0) * ((t - 1)::DOUBLE / 399999.0) * ((t - 2)::DOUBLE / 399998.0)) AS xi FROM sz)
SELECT xi.pb AS batch_id, f.file_name, batch_edges::BIGINT AS batch_edges, t::BIGINT AS total_edges,
       least(t, 400000)::BIGINT AS sample_edges, coalesce(n, 0)::BIGINT AS sample_triangles, xi,
       round(xi * coalesce(n, 0))::BIGINT AS estimate
FROM xi LEFT JOIN tau USING (pb) JOIN f ON f.batch_id = xi.pb
