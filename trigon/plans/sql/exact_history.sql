-- Per batch with new edges: new and running edges and triangles.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
t AS (SELECT greatest(x.batch_id, y.batch_id, z.batch_id) AS batch_id FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst),
nb AS (SELECT batch_id, count(*) AS n FROM e GROUP BY 1),
nt AS (SELECT batch_id, count(*) AS n FROM t GROUP BY 1)
SELECT nb.batch_id, nb.n::BIGINT AS batch_edges, (sum(nb.n) OVER (ORDER BY nb.batch_id))::BIGINT AS total_edges,
       coalesce(nt.n, 0)::BIGINT AS new_triangles, (sum(coalesce(nt.n, 0)) OVER (ORDER BY nb.batch_id))::BIGINT AS triangles
FROM nb LEFT JOIN nt USING (batch_id)
