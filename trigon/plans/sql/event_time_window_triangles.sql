-- Triangles per six-hour event-time window.
WITH k AS (SELECT time_bucket(INTERVAL 6 HOUR, event_time, TIMESTAMPTZ '2026-03-02 00:00:00+00') AS window_start, src, dst FROM edge_events WHERE event_time IS NOT NULL),
w AS (SELECT DISTINCT window_start FROM k),
e AS (SELECT DISTINCT window_start, least(src, dst) AS src, greatest(src, dst) AS dst FROM k WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
n AS (SELECT window_start, count(*) AS n FROM e GROUP BY ALL),
t AS (SELECT x.window_start, count(*) AS n FROM e x JOIN e y ON x.window_start = y.window_start AND  x.dst = y.src
      JOIN e z ON z.window_start = x.window_start AND  z.src = x.src AND z.dst = y.dst GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, coalesce(n.n, 0)::BIGINT AS edges, coalesce(t.n, 0)::BIGINT AS triangles
FROM w LEFT JOIN n USING (window_start) LEFT JOIN t USING (window_start)
