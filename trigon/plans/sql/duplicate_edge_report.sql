-- How raw rows shrink to new edges per batch.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
nb AS (SELECT batch_id, count(*) AS n FROM e GROUP BY 1)
SELECT r.batch_id, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE src IS NULL OR dst IS NULL)::BIGINT AS null_rows,
  count(*) FILTER (WHERE src = dst)::BIGINT AS self_loop_rows,
  coalesce(any_value(nb.n), 0)::BIGINT AS new_edges,
  (count(*) - count(*) FILTER (WHERE src IS NULL OR dst IS NULL) - count(*) FILTER (WHERE src = dst) - coalesce(any_value(nb.n), 0))::BIGINT AS repeat_rows
FROM edge_events r LEFT JOIN nb USING (batch_id) GROUP BY r.batch_id
