-- Per vertex the ten vertices not joined to it with which it shares the most neighbours.
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edge_events WHERE src <> dst),
ends AS (SELECT a AS v, b AS n FROM e UNION ALL SELECT b, a FROM e),
shared AS (SELECT x.v AS vertex, y.v AS suggested, count(*) AS common_neighbours
           FROM ends x JOIN ends y ON x.n = y.n AND x.v <> y.v GROUP BY ALL),
ranked AS (SELECT vertex, row_number() OVER (PARTITION BY vertex ORDER BY common_neighbours DESC, suggested) AS rank,
                  suggested, common_neighbours
           FROM shared ANTI JOIN ends ON vertex = v AND suggested = n)
SELECT * FROM ranked WHERE rank <= 10
