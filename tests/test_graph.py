import random

import pytest
from pyspark.sql import functions as F

from tests.brute import clique, local_counts, simple, triangles
from trigon.operators import graph as G

SCHEMA = "src bigint, dst bigint"

# Made-up graph with direction, repeats, self-loops and a self-loop-only vertex.
DIRTY = [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (9, 9), (3, 4)]


def wheel(n):
    rim = [(i, i % n + 1) for i in range(1, n + 1)]
    return rim + [(0, i) for i in range(1, n + 1)]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "rows, expected",
    [([], 0), (DIRTY, 1), (clique(6), 20), ([(a, b) for a in range(3) for b in range(10, 14)], 0), (wheel(7), 7)],
)
def test_triangle_count(spark, rows, expected):
    df = spark.createDataFrame(rows, SCHEMA)
    out = G.triangle_count(G.canonical_edges(df)).first()
    assert out["triangles"] == expected
    assert out["edges"] == len(simple(rows))


def test_dirty_local_counts_keep_loop_only_vertices(spark):
    df = spark.createDataFrame(DIRTY, SCHEMA)
    out = dict(G.local_triangle_counts(G.canonical_edges(df), G.vertex_set(df)).collect())
    assert out == {1: 1, 2: 1, 3: 1, 4: 0, 9: 0}


def test_wheel_hub_counts(spark):
    df = spark.createDataFrame(wheel(8), SCHEMA)
    out = dict(G.local_triangle_counts(G.canonical_edges(df)).collect())
    assert out[0] == 8 and all(out[i] == 2 for i in range(1, 9))


@pytest.mark.parametrize("heavy", [G.HEAVY_DEGREE, 2])
def test_random_graph_matches_brute_force(spark, heavy):
    rnd = random.Random(7)
    # A hub touching a third of the rows, repeats in both directions, loops and nulls.
    rows = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(300)]
    rows += [(0, rnd.randrange(40)) for _ in range(150)] + [(None, 3), (5, None), (6, 6)]
    df = spark.createDataFrame(rows, SCHEMA)
    edges = G.canonical_edges(df)
    truth = triangles(simple(rows))
    listed = G.list_triangles(edges, heavy_degree=heavy, salts=4)
    assert set(rows_of(listed)) == truth and listed.count() == len(truth)
    local = dict(G.local_triangle_counts(edges, heavy_degree=heavy, salts=4).collect())
    expect = local_counts(simple(rows), {v for e in simple(rows) for v in e})
    assert local == expect
    assert sum(local.values()) == 3 * len(truth)


def test_triangles_with_max_attribute(spark):
    # Late closure: 1-2, 2-3, 1-3 in three batches.
    df = spark.createDataFrame([(1, 2, 0), (2, 3, 1), (3, 1, 2), (1, 2, 5)], "src bigint, dst bigint, batch_id bigint")
    edges = G.first_batch_edges(df)
    assert rows_of(G.triangles_with_max(edges, "batch_id")) == [(1, 2, 3, 2)]


def test_grouped_counts_are_independent(spark):
    rows = [(w, a, b) for w in (0, 1) for a, b in clique(4 + w)]
    df = spark.createDataFrame(rows, "w bigint, src bigint, dst bigint")
    out = dict(G.triangle_counts_by(G.canonical_edges(df, ["w"]), ["w"]).collect())
    assert out == {0: 4, 1: 10}


def test_adjacency_is_symmetric(spark):
    df = spark.createDataFrame(DIRTY, SCHEMA)
    adj = {r["vertex"]: r["neighbors"] for r in G.adjacency_lists(G.canonical_edges(df)).collect()}
    assert adj == {1: [2, 3], 2: [1, 3], 3: [1, 2, 4], 4: [3]}
