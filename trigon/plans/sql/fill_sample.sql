-- The first 400,000 edges in (batch, src, dst) order.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2)
SELECT src, dst, batch_id, (row_number() OVER (ORDER BY batch_id, src, dst) - 1)::BIGINT AS seq
FROM e ORDER BY batch_id, src, dst LIMIT 400000
