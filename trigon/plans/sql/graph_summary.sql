-- One-row profile of the edge stream.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = x.src AND z.dst = y.dst),
v AS (SELECT DISTINCT x FROM (
  SELECT src AS x FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL SELECT dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL)),
tv AS (SELECT DISTINCT x FROM (SELECT a AS x FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri))
SELECT (SELECT count(*) FROM edge_events)::BIGINT AS rows,
       (SELECT count(*) FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)::BIGINT AS usable_rows,
       (SELECT count(*) FROM v)::BIGINT AS vertices, (SELECT count(*) FROM e)::BIGINT AS edges,
       (SELECT count(*) FROM tri)::BIGINT AS triangles, (SELECT count(*) FROM tv)::BIGINT AS triangle_vertices
