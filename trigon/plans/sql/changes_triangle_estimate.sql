-- Sampled estimate of the graph after all changes, M = 400,000, seed 42.
WITH c AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, seq, trim(op) AS op FROM edge_changes
   WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND trim(op) IN ('+', '-')),
e AS (SELECT src, dst FROM (SELECT src, dst, arg_max(op, seq) AS op FROM c GROUP BY 1, 2) WHERE op = '+'),
s AS (SELECT src, dst FROM e ORDER BY ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 15))::BIGINT, src, dst LIMIT 400000),
t AS (SELECT count(*)::DOUBLE AS t FROM e),
tau AS (SELECT count(*) AS n FROM s x JOIN s y ON x.dst = y.src JOIN s z ON z.src = x.src AND z.dst = y.dst),
xi AS (SELECT greatest(1.0, (t / 400000.0) * ((t - 1) / 399999.0) * ((t - 2) / 399998.0)) AS xi, t FROM t)
SELECT t::BIGINT AS total_edges, least(t, 400000)::BIGINT AS sample_edges, n::BIGINT AS sample_triangles,
       xi, round(xi * n)::BIGINT AS estimate FROM xi, tau
