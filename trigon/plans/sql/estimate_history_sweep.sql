-- Per usable priority setting and batch with new edges, the running report.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2), used AS (SELECT setting_id, capacity, seed, coalesce(lower(trim(rounding)), 'result') AS rounding FROM sample_settings
  WHERE capacity >= 3 AND lower(trim(policy)) = 'priority' AND (rounding IS NULL OR lower(trim(rounding)) IN ('result', 'factor'))),
nb AS (SELECT batch_id AS pb, count(*) AS batch_edges FROM e GROUP BY 1),
sz AS (SELECT pb, sum(batch_edges) OVER (ORDER BY pb) AS t FROM nb),
k AS (SELECT u.setting_id, u.capacity, e.src, e.dst, e.batch_id,
             ('0x' || substr(md5(concat_ws(':', u.seed, e.src, e.dst)), 1, 15))::BIGINT AS h FROM used u, e),
pre AS (SELECT nb.pb, k.* FROM nb JOIN k ON k.batch_id <= nb.pb),
s AS (SELECT setting_id, pb, src, dst FROM (SELECT *, row_number() OVER (PARTITION BY setting_id, pb ORDER BY h, src, dst) AS rn FROM pre)
      WHERE rn <= capacity),
tau AS (SELECT x.setting_id, x.pb, count(*) AS n FROM s x JOIN s y ON x.setting_id = y.setting_id AND x.pb = y.pb AND x.dst = y.src
        JOIN s z ON z.setting_id = x.setting_id AND z.pb = x.pb AND z.src = x.src AND z.dst = y.dst GROUP BY 1, 2),
r AS (SELECT u.setting_id, u.capacity, u.rounding, sz.pb, sz.t, coalesce(tau.n, 0) AS n,
      greatest(1.0, (t::DOUBLE / capacity) * ((t - 1)::DOUBLE / (capacity - 1)) * ((t - 2)::DOUBLE / (capacity - 2))) AS xi
      FROM used u CROSS JOIN sz LEFT JOIN tau ON tau.setting_id = u.setting_id AND tau.pb = sz.pb)
SELECT setting_id, pb AS batch_id, t::BIGINT AS total_edges, least(t, capacity)::BIGINT AS sample_edges, n::BIGINT AS sample_triangles,
       xi, CASE WHEN rounding = 'factor' THEN round(xi) * n ELSE round(xi * n) END::BIGINT AS estimate FROM r
