import math
import random
from collections import Counter
from itertools import combinations
from statistics import pstdev

import pytest

from tests.brute import clique, local_counts, triangles
from trigon.operators.accuracy import plan_capacity
from trigon.operators.neighbourhoods import closure_rates, neighbourhood_density


def frame(spark, edges):
    return spark.createDataFrame(sorted(edges), "src bigint, dst bigint")


@pytest.mark.parametrize("edges", [clique(5), clique(4)[:5], [(1, 2), (1, 3), (2, 3), (4, 5), (4, 6), (5, 6), (1, 4), (2, 4), (7, 8)], clique(3), [(1, 2)], []])
def test_planned_error_is_the_spread_over_all_samples(spark, edges):
    t, exact = len(edges), len(triangles(edges))
    settings = spark.createDataFrame([(m,) for m in (1, 2, *range(3, 12), 5)], "capacity bigint")
    rows = {r.capacity: r for r in plan_capacity(frame(spark, edges), settings).collect()}
    assert sorted(rows) == list(range(3, 12))
    for m, row in rows.items():
        xi = max(1.0, t * (t - 1) * (t - 2) / (m * (m - 1) * (m - 2)))
        spread = pstdev(xi * len(triangles(s)) for s in combinations(edges, min(t, m)))
        assert (row.total_edges, row.exact) == (t, exact)
        assert row.standard_error == pytest.approx(spread, abs=1e-6)
        assert row.relative_error == (pytest.approx(spread / exact, abs=1e-6) if exact else None)


def closed_by_age(edges):
    """Rates from a list of every pair of edges with a common vertex."""
    wedges = []
    for (e, f) in combinations(edges, 2):
        rest = set(e) ^ set(f)
        if len(rest) == 2:
            opened, closing = max(edges[e], edges[f]), edges.get((min(rest), max(rest)))
            if closing is None or closing > opened:
                wedges.append((opened, closing and closing - opened))
    latest, still, rows = max(edges.values(), default=0), 1.0, []
    for age, closed in sorted(Counter(a for _, a in wedges if a).items()):
        at_risk = sum(o <= latest - age and (a is None or a >= age) for o, a in wedges)
        still *= 1 - closed / at_risk
        rows.append((age, at_risk, closed, closed / at_risk, still))
    return rows


def test_closure_rates_equal_a_list_of_wedges(spark):
    rnd = random.Random(5)
    everyone = {e: rnd.randint(3, 12) for e in clique(14) if rnd.random() < 0.5} | {(0, v): rnd.randint(3, 12) for v in range(1, 40)}
    for edges in (everyone, dict.fromkeys(clique(5), 4), {(1, 2): 1, (2, 3): 2, (1, 3): 5}, {}):
        rows = closure_rates(spark.createDataFrame([(*e, b) for e, b in edges.items()], "src bigint, dst bigint, batch_id bigint")).collect()
        expected = closed_by_age(edges)
        assert len(rows) == len(expected)
        for row, wanted in zip(sorted(rows), expected):
            assert tuple(row) == pytest.approx(wanted)


def test_density_is_told_from_the_fitted_line(spark):
    star_and_clique = [(0, v) for v in range(10, 30)] + clique(6) + [(1, 0)]
    rows = {r.vertex: r for r in neighbourhood_density(frame(spark, star_and_clique)).collect()}
    count = local_counts(star_and_clique, rows)
    degree = Counter(v for e in star_and_clique for v in e)
    x, y = [math.log(degree[v]) for v in rows], [math.log(degree[v] + count[v]) for v in rows]
    mx, my = sum(x) / len(x), sum(y) / len(y)
    slope = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
    for v, a, b in zip(rows, x, y):
        assert (rows[v].degree, rows[v].triangles) == (degree[v], count[v])
        assert rows[v].ratio == pytest.approx(math.exp(b - my - slope * (a - mx)))
    assert rows[0].ratio < 1 < rows[3].ratio
    assert [r.ratio for r in neighbourhood_density(frame(spark, clique(4))).collect()] == pytest.approx([1.0] * 4)
    assert neighbourhood_density(frame(spark, [])).count() == 0
