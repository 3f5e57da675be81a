-- Triangles per vertex, zeros for vertices (self-loop-only ones too) in none.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst),
v AS (SELECT DISTINCT x AS vertex FROM (
  SELECT src AS x FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL SELECT dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL)),
c AS (SELECT x AS vertex, count(*) AS n FROM (SELECT a AS x FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY 1)
SELECT v.vertex, coalesce(c.n, 0)::BIGINT AS triangles FROM v LEFT JOIN c USING (vertex)
