-- Every pair of edges with a common vertex, with the batch in which it opens and that of the edge that closes it.
WITH e AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(batch_id) AS batch FROM edge_events WHERE src <> dst GROUP BY ALL),
ends AS (SELECT a AS v, b AS n, batch FROM e UNION ALL SELECT b, a, batch FROM e),
w AS (SELECT greatest(x.batch, y.batch) AS opened, e.batch - greatest(x.batch, y.batch) AS age
      FROM ends x JOIN ends y ON x.v = y.v AND x.n < y.n LEFT JOIN e ON e.a = x.n AND e.b = y.n),
open AS (SELECT * FROM w WHERE age IS NULL OR age > 0),
ages AS (SELECT age AS k, count(*) AS closed FROM open WHERE age IS NOT NULL GROUP BY age),
risk AS (SELECT k, closed, sum(n)::BIGINT AS at_risk
         FROM ages JOIN (SELECT opened, age, count(*) AS n FROM open GROUP BY ALL) o
           ON opened <= (SELECT max(batch) FROM e) - k AND (age IS NULL OR age >= k)
         GROUP BY k, closed)
SELECT k AS age, at_risk, closed, closed / at_risk AS rate, product(1 - closed / at_risk) OVER (ORDER BY k) AS still_open FROM risk
