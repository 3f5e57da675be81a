-- The min(t, 400,000) edges with the smallest (h, src, dst), seed 42.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT src, dst, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 15))::BIGINT AS h FROM e ORDER BY h, src, dst LIMIT 400000
