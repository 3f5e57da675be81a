-- Vertices whose degree squared is at least twice the number of edges, with their share of all triangles.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events
   WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
d AS (SELECT vertex, count(*) AS degree FROM (SELECT src AS vertex FROM e UNION ALL SELECT dst FROM e) GROUP BY 1),
tri AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst),
n AS (SELECT vertex, count(*) AS n FROM (SELECT a AS vertex FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY 1)
SELECT vertex, degree, coalesce(n, 0)::BIGINT AS triangles, coalesce(n, 0) / nullif((SELECT count(*) FROM tri), 0)::DOUBLE AS share
FROM d LEFT JOIN n USING (vertex) WHERE degree * degree >= 2 * (SELECT count(*) FROM e)
