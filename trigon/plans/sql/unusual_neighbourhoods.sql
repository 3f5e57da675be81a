-- Edges among each vertex and its neighbours, against a line fitted to the logarithms of all vertices.
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edge_events WHERE src <> dst),
t AS (SELECT x.a AS a, x.b AS b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
v AS (SELECT vertex, count(*) AS degree FROM (SELECT unnest([a, b]) AS vertex FROM e) GROUP BY vertex),
n AS (SELECT vertex, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS vertex FROM t) GROUP BY vertex),
p AS (SELECT vertex, degree, coalesce(triangles, 0) AS triangles, ln(degree) AS x, ln(degree + coalesce(triangles, 0)) AS y
      FROM v LEFT JOIN n USING (vertex)),
line AS (SELECT CASE WHEN min(degree) < max(degree) THEN regr_slope(y, x) ELSE 0 END AS slope, avg(x) AS mx, avg(y) AS my FROM p)
SELECT vertex, degree, triangles, exp(my + slope * (x - mx)) AS expected_edges,
       (degree + triangles) / exp(my + slope * (x - mx)) AS ratio
FROM p, line
