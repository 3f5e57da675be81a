-- The variance of the sampled triangle count, from how many edges each pair of triangles has together.
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edge_events WHERE src <> dst),
tri AS (SELECT x.a AS a, x.b AS b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
s AS (SELECT count(*) AS n FROM (SELECT unnest([[a, b], [a, c], [b, c]]) AS side FROM tri) GROUP BY side),
g AS (SELECT (SELECT count(*) FROM e) AS t, (SELECT count(*) FROM tri) AS x, (SELECT coalesce(sum(n * (n - 1)), 0) FROM s) AS shared),
m AS (SELECT DISTINCT capacity AS m FROM sample_settings WHERE capacity >= 3),
p AS (SELECT m, t, x, shared, (m / t) * ((m - 1) / (t - 1)) * ((m - 2) / (t - 2)) AS p3,
             ((m - 3) / (t - 3)) * ((m - 4) / (t - 4)) AS p2, (m - 5) / (t - 5) AS p1 FROM m, g),
r AS (SELECT m, t, x, CASE WHEN m >= t THEN 0 ELSE sqrt(x * p3 + shared * p3 * p2 + (x::DOUBLE * x - x - shared) * p3 * p2 * p1
             - x::DOUBLE * x * p3 * p3) / p3 END AS error FROM p)
SELECT m AS capacity, t AS total_edges, x AS exact, error AS standard_error, CASE WHEN x > 0 THEN error / x END AS relative_error FROM r
