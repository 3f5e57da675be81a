-- The 100 vertices in the most triangles, ties by id.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst),
c AS (SELECT x AS vertex, count(*) AS n FROM (SELECT a AS x FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, vertex)::BIGINT AS rank, vertex, n::BIGINT AS triangles
FROM c ORDER BY n DESC, vertex LIMIT 100
