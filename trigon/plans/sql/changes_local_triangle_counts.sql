-- Triangles per endpoint of a present edge.
WITH c AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, seq, trim(op) AS op FROM edge_changes
   WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND trim(op) IN ('+', '-')),
e AS (SELECT src, dst FROM (SELECT src, dst, arg_max(op, seq) AS op FROM c GROUP BY 1, 2) WHERE op = '+'),
tri AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst),
vx AS (SELECT DISTINCT x AS vertex FROM (SELECT src AS x FROM e UNION ALL SELECT dst FROM e)),
n AS (SELECT x AS vertex, count(*) AS n FROM (SELECT a AS x FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY 1)
SELECT vertex, coalesce(n, 0)::BIGINT AS triangles FROM vx LEFT JOIN n USING (vertex)
