-- The graph at the end of each hour with a valid change, counted anew every time.
WITH valid AS (
    SELECT seq, least(src, dst) AS a, greatest(src, dst) AS b, trim(op, ' ') AS op, date_trunc('hour', changed_at) AS hour
    FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND trim(op, ' ') IN ('+', '-')
),
hours AS (SELECT DISTINCT hour FROM valid),
present AS (
    SELECT h.hour, a, b
    FROM hours h JOIN valid v ON v.hour <= h.hour
    GROUP BY h.hour, a, b
    HAVING max_by(op, seq) = '+'
),
edge_counts AS (SELECT hour, count(*) AS edges FROM present GROUP BY hour),
triangle_counts AS (
    SELECT x.hour, count(*) AS triangles
    FROM present x
    JOIN present y ON y.hour = x.hour AND y.a = x.b
    JOIN present z ON z.hour = x.hour AND z.a = x.a AND z.b = y.b
    GROUP BY x.hour
)
SELECT hour, coalesce(edges, 0)::BIGINT AS edges, coalesce(triangles, 0)::BIGINT AS triangles
FROM hours LEFT JOIN edge_counts USING (hour) LEFT JOIN triangle_counts USING (hour)
