-- Triangles gained and lost between the graph before 2026-03-05 12:00 UTC and after all changes.
WITH c AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, seq, trim(op) AS op, changed_at FROM edge_changes
   WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND trim(op) IN ('+', '-')),
aft AS (SELECT src, dst FROM (SELECT src, dst, arg_max(op, seq) AS op FROM c GROUP BY 1, 2) WHERE op = '+'),
bef AS (SELECT src, dst FROM (SELECT src, dst, arg_max(op, seq) AS op FROM c
        WHERE changed_at < TIMESTAMPTZ '2026-03-05 12:00:00+00' GROUP BY 1, 2) WHERE op = '+'),
ta AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM aft x JOIN aft y ON x.dst = y.src JOIN aft z ON z.src = x.src AND z.dst = y.dst),
tb AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM bef x JOIN bef y ON x.dst = y.src JOIN bef z ON z.src = x.src AND z.dst = y.dst)
SELECT a, b, c, 'gained' AS change FROM (SELECT * FROM ta EXCEPT SELECT * FROM tb)
UNION ALL SELECT a, b, c, 'lost' FROM (SELECT * FROM tb EXCEPT SELECT * FROM ta)
