-- Each setting's estimate against the exact count.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), used AS (SELECT setting_id, capacity, seed, coalesce(lower(trim(rounding)), 'result') AS rounding FROM sample_settings
  WHERE capacity >= 3 AND lower(trim(policy)) = 'priority' AND (rounding IS NULL OR lower(trim(rounding)) IN ('result', 'factor'))),
t AS (SELECT count(*) AS t FROM e),
k AS (SELECT u.setting_id, e.src, e.dst, ('0x' || substr(md5(concat_ws(':', u.seed, e.src, e.dst)), 1, 15))::BIGINT AS h FROM used u, e),
s AS (SELECT setting_id, src, dst FROM (SELECT k.*, u.capacity, row_number() OVER (PARTITION BY k.setting_id ORDER BY h, src, dst) AS rn
      FROM k JOIN used u USING (setting_id)) WHERE rn <= capacity),
tau AS (SELECT x.setting_id, count(*) AS n FROM s x JOIN s y ON x.setting_id = y.setting_id AND x.dst = y.src
        JOIN s z ON z.setting_id = x.setting_id AND z.src = x.src AND z.dst = y.dst GROUP BY 1),
sw AS (SELECT u.setting_id, u.capacity, u.seed, u.rounding, t.t, least(t.t, u.capacity) AS sample_edges, coalesce(tau.n, 0) AS n,
       greatest(1.0, (t.t::DOUBLE / u.capacity) * ((t.t - 1)::DOUBLE / (u.capacity - 1)) * ((t.t - 2)::DOUBLE / (u.capacity - 2))) AS xi
       FROM used u CROSS JOIN t LEFT JOIN tau USING (setting_id)),
est AS (SELECT *, CASE WHEN rounding = 'factor' THEN round(xi) * n ELSE round(xi * n) END::BIGINT AS estimate FROM sw), ex AS (SELECT count(*) AS exact FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst)
SELECT setting_id, estimate, exact::BIGINT AS exact,
       CASE WHEN exact <> 0 THEN (estimate - exact)::DOUBLE / exact END AS relative_error FROM est, ex
