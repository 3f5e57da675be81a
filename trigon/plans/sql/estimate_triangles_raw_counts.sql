-- Estimate without de-duplication: raw rows count toward t and take sample slots.
WITH r AS (SELECT src, dst, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 15))::BIGINT AS h FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL),
s AS (SELECT * FROM r ORDER BY h, src, dst LIMIT 400000),
e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM s WHERE src <> dst),
tau AS (SELECT count(*) AS n FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst),
t AS (SELECT count(*)::DOUBLE AS t FROM r),
xi AS (SELECT greatest(1.0, (t / 400000.0) * ((t - 1) / 399999.0) * ((t - 2) / 399998.0)) AS xi, t FROM t)
SELECT t::BIGINT AS total_edges, least(t, 400000)::BIGINT AS sample_edges, n::BIGINT AS sample_triangles,
       xi, round(xi * n)::BIGINT AS estimate FROM xi, tau
