import datetime as dt
import random
from itertools import combinations

import pytest

from trigon.operators.components import connected_components
from trigon.operators.sampling import priority_sample, with_priority
from trigon.plans.changes import component_profile


def groups(edges):
    """The least vertex that each vertex can reach."""
    least = {v: v for edge in edges for v in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_random_edges(spark):
    rnd = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    edges += [(rnd.randint(1000, 1100), rnd.randint(1000, 1100)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert {r.node: r.component for r in found} == groups(edges) and len(found) == len(groups(edges))
    assert connected_components(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_component_profile_equals_brute_force(spark, tmp_path):
    rnd = random.Random(4)
    edges = {tuple(sorted(rnd.sample(range(k, k + 12), 2))) for k in (0, 20, 40) for _ in range(22)} | {(90, 91)}
    rows = [(i, b, a, " +", dt.datetime(2026, 3, 2)) for i, (a, b) in enumerate(sorted(edges))]
    table = spark.createDataFrame(rows, "seq bigint, src bigint, dst bigint, op string, changed_at timestamp")
    table.write.parquet(str(tmp_path / "edge_changes.parquet"))
    least, near = groups(edges), {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    closed = {v: sum(tuple(sorted(p)) in edges for p in combinations(n, 2)) for v, n in near.items()}
    for row in component_profile(spark, str(tmp_path)).collect():
        own = [v for v in near if least[v] == row.component]
        pairs = {v: len(near[v]) * (len(near[v]) - 1) / 2 for v in own}
        assert (row.vertices, row.edges) == (len(own), sum(len(near[v]) for v in own) / 2)
        assert row.triangles == sum(closed[v] for v in own) / 3
        assert row.average_clustering == pytest.approx(sum(closed[v] / pairs[v] if pairs[v] else 0 for v in own) / len(own))
        whole = sum(pairs.values())
        assert row.transitivity == (pytest.approx(sum(closed[v] for v in own) / whole) if whole else None)


@pytest.mark.parametrize("capacity", [3, 100, 1999, 2000, 5000])
def test_one_sample_is_the_smallest_priorities(spark, capacity):
    edges = spark.range(2000).selectExpr("id AS src", "id * 7 + 1 AS dst")
    ranked = sorted((r.h, r.src, r.dst) for r in with_priority(edges, 42).collect())
    found = priority_sample(edges, capacity, 42).collect()
    assert sorted((r.h, r.src, r.dst) for r in found) == ranked[:capacity]
    assert {r.grand_total for r in found} == {2000}
