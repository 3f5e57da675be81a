-- Ascending neighbour arrays of the simple graph.
WITH e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT vertex, list_sort(list(n)) AS neighbors FROM (
  SELECT src AS vertex, dst AS n FROM e UNION ALL SELECT dst, src FROM e) GROUP BY vertex
