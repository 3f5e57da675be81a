-- Distinct edges and triangles of the whole stream, by a three-way self-join.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst)
SELECT (SELECT count(*) FROM e)::BIGINT AS edges, (SELECT count(*) FROM tri)::BIGINT AS triangles
