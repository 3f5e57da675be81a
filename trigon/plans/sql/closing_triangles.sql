-- Each triangle with the batch of its last edge.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2)
SELECT x.src AS a, x.dst AS b, y.dst AS c, greatest(x.batch_id, y.batch_id, z.batch_id) AS batch_id
FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst
