-- Per batch present: rows, new edges, running total, sample size and phase at M = 400,000.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
r AS (SELECT batch_id, count(*) AS rows FROM edge_events GROUP BY 1),
nb AS (SELECT batch_id, count(*) AS n FROM e GROUP BY 1),
s AS (SELECT r.batch_id, r.rows, coalesce(nb.n, 0) AS batch_edges,
             sum(coalesce(nb.n, 0)) OVER (ORDER BY r.batch_id) AS total_edges FROM r LEFT JOIN nb USING (batch_id)),
p AS (SELECT *, coalesce(lag(total_edges) OVER (ORDER BY batch_id), 0) AS prev FROM s)
SELECT batch_id, rows::BIGINT AS rows, batch_edges::BIGINT AS batch_edges, total_edges::BIGINT AS total_edges,
       least(total_edges, 400000)::BIGINT AS sample_edges,
       CASE WHEN total_edges <= 400000 THEN 'fill' WHEN prev < 400000 THEN 'top_up' ELSE 'replace' END AS phase
FROM p
