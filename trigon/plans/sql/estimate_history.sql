-- Per batch with new edges: the priority-sample report, M = 400,000, seed 42.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
k AS (SELECT *, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 15))::BIGINT AS h FROM e),
nb AS (SELECT batch_id AS pb, count(*) AS batch_edges FROM e GROUP BY 1),
sz AS (SELECT pb, batch_edges, sum(batch_edges) OVER (ORDER BY pb) AS t,
              sum(batch_edges) OVER (ORDER BY pb) - batch_edges AS prev FROM nb),
pre AS (SELECT nb.pb, k.src, k.dst, k.h FROM nb JOIN k ON k.batch_id <= nb.pb),
s AS (SELECT pb, src, dst FROM (SELECT *, row_number() OVER (PARTITION BY pb ORDER BY h, src, dst) AS rn FROM pre) WHERE rn <= 400000),
tau AS (SELECT x.pb, count(*) AS n FROM s x JOIN s y ON x.pb = y.pb AND x.dst = y.src
        JOIN s z ON z.pb = x.pb AND z.src = x.src AND z.dst = y.dst GROUP BY 1)
SELECT pb AS batch_id, batch_edges::BIGINT AS batch_edges, t::BIGINT AS total_edges, least(t, 400000)::BIGINT AS sample_edges,
       coalesce(n, 0)::BIGINT AS sample_triangles, greatest(1.0, (t::DOUBLE / 400000.0) * ((t - 1)::DOUBLE / 399999.0) * ((t - 2)::DOUBLE / 399998.0)) AS xi, round(greatest(1.0, (t::DOUBLE / 400000.0) * ((t - 1)::DOUBLE / 399999.0) * ((t - 2)::DOUBLE / 399998.0)) * coalesce(n, 0))::BIGINT AS estimate,
       CASE WHEN t <= 400000 THEN 'fill' WHEN prev < 400000 THEN 'top_up' ELSE 'replace' END AS phase
FROM sz LEFT JOIN tau USING (pb)
