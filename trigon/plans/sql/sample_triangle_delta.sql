-- Sampled triangles gained and lost per batch.
WITH e AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(batch_id) AS batch_id FROM edge_events WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
k AS (SELECT *, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 15))::BIGINT AS h FROM e),
nb AS (SELECT batch_id AS pb, count(*) AS batch_edges FROM e GROUP BY 1),
sz AS (SELECT pb, batch_edges, sum(batch_edges) OVER (ORDER BY pb) AS t,
              sum(batch_edges) OVER (ORDER BY pb) - batch_edges AS prev FROM nb),
pre AS (SELECT nb.pb, k.src, k.dst, k.h FROM nb JOIN k ON k.batch_id <= nb.pb),
s AS (SELECT pb, src, dst FROM (SELECT *, row_number() OVER (PARTITION BY pb ORDER BY h, src, dst) AS rn FROM pre) WHERE rn <= 400000),
tau AS (SELECT x.pb, count(*) AS n FROM s x JOIN s y ON x.pb = y.pb AND x.dst = y.src
        JOIN s z ON z.pb = x.pb AND z.src = x.src AND z.dst = y.dst GROUP BY 1),
lt AS (SELECT x.pb, x.src AS a, x.dst AS b, y.dst AS c FROM s x JOIN s y ON x.pb = y.pb AND x.dst = y.src
       JOIN s z ON z.pb = x.pb AND z.src = x.src AND z.dst = y.dst),
nxt AS (SELECT pb, lag(pb) OVER (ORDER BY pb) AS prev_pb FROM sz),
g AS (SELECT nxt.pb, count(*) AS n FROM nxt JOIN lt ON lt.pb = nxt.pb
      WHERE NOT EXISTS (SELECT 1 FROM lt l2 WHERE l2.pb = nxt.prev_pb AND l2.a = lt.a AND l2.b = lt.b AND l2.c = lt.c) GROUP BY 1),
l AS (SELECT nxt.pb, count(*) AS n FROM nxt JOIN lt ON lt.pb = nxt.prev_pb
      WHERE NOT EXISTS (SELECT 1 FROM lt l2 WHERE l2.pb = nxt.pb AND l2.a = lt.a AND l2.b = lt.b AND l2.c = lt.c) GROUP BY 1)
SELECT nxt.pb AS batch_id, coalesce(tp.n, 0)::BIGINT AS before, coalesce(g.n, 0)::BIGINT AS gained,
       coalesce(l.n, 0)::BIGINT AS lost, coalesce(ta.n, 0)::BIGINT AS after
FROM nxt LEFT JOIN tau tp ON tp.pb = nxt.prev_pb LEFT JOIN tau ta ON ta.pb = nxt.pb
LEFT JOIN g ON g.pb = nxt.pb LEFT JOIN l ON l.pb = nxt.pb
