import datetime as dt
import random

from tests.brute import triangles
from trigon.operators.changes import hourly_graph, presence_spans

SCHEMA = "seq bigint, src bigint, dst bigint, op string, changed_at timestamp"
START = dt.datetime(2026, 3, 2)


def at(hours):
    return START + dt.timedelta(hours=hours)


def spans(spark, rows):
    made = presence_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    first = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    return {(r.src, r.dst): [(s.start - first, s.end - first if s.end < 1 << 40 else None) for s in r.spans] for r in made}


def test_late_changes_count_from_their_own_hour(spark):
    rows = [
        (1, 1, 2, "+", at(0)),
        (9, 2, 1, "-", at(2)),  # decides from hour 2 on, whatever comes later with a lower number
        (5, 1, 2, "+", at(3)),
        (10, 1, 2, " + ", at(5)),
        (2, 3, 4, "-", at(0)),
        (7, 3, 4, "+", at(1.5)),
        (6, 3, 4, "-", at(1)),
        (3, 5, 5, "+", at(1)),
        (4, 5, 6, "add", at(1)),
    ]
    assert spans(spark, rows) == {(1, 2): [(0, 2), (5, None)], (3, 4): [(1, None)]}


def test_history_equals_counting_each_hour(spark):
    rnd = random.Random(12)
    rows = [(n, *rnd.sample(range(8), 2), rnd.choice("++-"), at(rnd.choice([0, 1, 2, 5, 9]) + rnd.random())) for n in range(150)]
    found = {r.hour: (r.edges, r.triangles) for r in hourly_graph(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {}
    for hour in {r[4].replace(minute=0, second=0, microsecond=0) for r in rows}:
        last = {(min(a, b), max(a, b)): op for _, a, b, op, when in sorted(rows) if when < hour + dt.timedelta(hours=1)}
        present = {e for e, op in last.items() if op == "+"}
        expected[hour] = (len(present), len(triangles(present)))
    assert found == expected
    assert hourly_graph(spark.createDataFrame([], SCHEMA)).count() == 0
