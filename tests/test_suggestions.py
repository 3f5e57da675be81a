import random
from collections import Counter

import pytest

from trigon.operators.suggestions import _near_low_degree, suggest_links


def by_counting(edges, k):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    rows = set()
    for v, own in near.items():
        shared = Counter(u for n in own for u in near[n] if u != v and u not in own)
        best = sorted(shared.items(), key=lambda s: (-s[1], s[0]))[:k]
        rows |= {(v, rank, u, n) for rank, (u, n) in enumerate(best, 1)}
    return rows


def suggested(spark, edges, **settings):
    rows = suggest_links(spark.createDataFrame(sorted(edges), "src bigint, dst bigint"), **settings).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("hub_degree", [0, 3, 9, 900])
def test_suggestions_equal_counting(spark, hub_degree):
    rnd = random.Random(hub_degree)
    # Three hubs that are joined to each other and share many of their neighbours, and loose edges around them.
    edges = {(h, v) for h in (0, 1, 2) for v in range(3, 90) if rnd.random() < 0.6} | {(0, 1), (1, 2)}
    edges |= {tuple(sorted(rnd.sample(range(3, 120), 2))) for _ in range(110)} | {(500, 501)}
    assert suggested(spark, edges, k=4, hub_degree=hub_degree) == by_counting(edges, 4)


def test_a_star_suggests_its_smallest_leaves(spark):
    edges = {(0, v) for v in range(1, 60)}
    found = suggested(spark, edges, hub_degree=5)
    assert found == by_counting(edges, 10) and (1, 1, 2, 1) in found and (59, 10, 10, 1) in found
    assert suggested(spark, set()) == set()


def test_pairs_around_a_vertex_come_once(spark):
    ends = spark.createDataFrame([(v, 0, False) for v in range(1, 6)], "vertex bigint, neighbor bigint, is_hub boolean")
    no_hubs = spark.createDataFrame([], "vertex bigint, hubs array<bigint>")
    found = [tuple(r) for r in _near_low_degree(ends, no_hubs).collect()]
    assert sorted(found) == [(a, b, 1) for a in range(1, 6) for b in range(a + 1, 6)]
