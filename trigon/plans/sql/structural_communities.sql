-- Cores by strong edges, communities by repeated steps along strong edges between cores, then roles.
WITH RECURSIVE e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edge_events WHERE src <> dst),
ends AS (SELECT a AS v, b AS n FROM e UNION ALL SELECT b, a FROM e),
size AS (SELECT v, count(*) + 1 AS s FROM ends GROUP BY v),
common AS (SELECT x.v AS v, x.n AS n, count(z.v) + 2 AS c
           FROM ends x JOIN ends y ON x.v = y.v LEFT JOIN ends z ON z.v = x.n AND z.n = y.n GROUP BY ALL),
strong AS (SELECT c.v, c.n FROM common c JOIN size p ON p.v = c.v JOIN size q ON q.v = c.n WHERE 4 * c.c * c.c >= p.s * q.s),
core AS (SELECT v FROM strong GROUP BY v HAVING count(*) >= 2),
reach AS (SELECT v AS start, v FROM core
          UNION SELECT start, s.n FROM reach r JOIN core USING (v) JOIN strong s ON s.v = r.v),
placed AS (SELECT r.start AS v, min(r.v) AS community FROM reach r GROUP BY r.start),
inside AS (SELECT v, community, 'core' AS role FROM placed
           UNION ALL SELECT s.v, p.community, 'member' FROM strong s JOIN placed p ON p.v = s.n WHERE s.v NOT IN (SELECT v FROM core)),
near AS (SELECT ends.v, count(DISTINCT community) AS n FROM ends LEFT JOIN inside ON inside.v = ends.n GROUP BY ends.v)
SELECT near.v AS vertex, community, coalesce(role, CASE WHEN n >= 2 THEN 'bridge' ELSE 'outlier' END) AS role
FROM near LEFT JOIN inside ON inside.v = near.v
