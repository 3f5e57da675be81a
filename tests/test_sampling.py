import random

import pytest
from pyspark.sql import functions as F

from tests.brute import priority, sample, simple, triangles
from trigon.functions.estimators import scale_factor, scaled_estimate
from trigon.operators import sampling as S
from trigon.operators.estimate import estimate_history, estimate_triangles, sample_triangle_delta
from trigon.operators.graph import first_batch_edges


def batched_rows(n=400, batches=8, seed=3):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(60), rnd.randrange(60), rnd.randrange(batches)) for _ in range(n)]
    return rows + [(None, 1, 0), (4, 4, 1)]


def first_batches(rows):
    first = {}
    for a, b, bt in rows:
        if a is None or b is None or a == b:
            continue
        e = (min(a, b), max(a, b))
        first[e] = min(first.get(e, bt), bt)
    return first


@pytest.mark.parametrize("m, sigmas", [(40, 10.0), (40, 0.0), (3, 10.0), (10_000, 10.0)])
def test_history_matches_brute_force(spark, m, sigmas):
    rows = batched_rows()
    df = spark.createDataFrame(rows, "src bigint, dst bigint, batch_id bigint")
    edges = first_batch_edges(df)
    hist = S.sample_history(S.with_priority(edges, 42), m, sigmas=sigmas)
    members = {(r["src"], r["dst"]): (r["entry_idx"], r["exit_idx"]) for r in hist.members.collect()}
    first = first_batches(rows)
    batches = sorted(set(first.values()))
    for i, b in enumerate(batches):
        truth = sample([e for e, bt in first.items() if bt <= b], m, 42)
        got = {e for e, (lo, hi) in members.items() if lo <= i <= hi}
        assert got == truth, f"batch {b}"
    report = {r["batch_id"]: r for r in estimate_history(edges, m, 42).collect()}
    for b in batches:
        prefix = [e for e, bt in first.items() if bt <= b]
        tau = len(triangles(sample(prefix, m, 42)))
        assert report[b]["sample_triangles"] == tau
        assert report[b]["total_edges"] == len(prefix)


def test_history_of_very_many_batches_and_of_groups(spark):
    """A thousand batches of a few edges each, in two groups of which one never fills its sample."""
    rnd = random.Random(9)
    edges = {(g, *sorted(rnd.sample(range(400), 2))): rnd.randrange(1000) for g, n in ((0, 4000), (1, 30)) for _ in range(n)}
    df = spark.createDataFrame([(*e, b) for e, b in edges.items()], "part bigint, src bigint, dst bigint, batch_id bigint")
    members = S.sample_history(S.with_priority(df, 42), 50, by=["part"]).members.collect()
    for group in (0, 1):
        own = {e[1:]: b for e, b in edges.items() if e[0] == group}
        batches = sorted(set(own.values()))
        ranges = {(r.src, r.dst): (r.entry_idx, r.exit_idx) for r in members if r.part == group}
        for i in range(0, len(batches), 37):
            truth = sample([e for e, b in own.items() if b <= batches[i]], 50, 42)
            assert {e for e, (lo, hi) in ranges.items() if lo <= i <= hi} == truth


def test_delta_adds_up(spark):
    rows = batched_rows(600, 10, 11)
    edges = first_batch_edges(spark.createDataFrame(rows, "src bigint, dst bigint, batch_id bigint"))
    hist = S.sample_history(S.with_priority(edges, 7), 30)
    prev = 0
    for r in sorted(sample_triangle_delta(hist).collect(), key=lambda r: r["batch_id"]):
        assert r["before"] == prev and r["after"] == r["before"] + r["gained"] - r["lost"]
        prev = r["after"]


def test_rejected_and_evicted_partition_the_edges(spark):
    rows = batched_rows(500, 6, 5)
    edges = first_batch_edges(spark.createDataFrame(rows, "src bigint, dst bigint, batch_id bigint"))
    hist = S.sample_history(S.with_priority(edges, 42), 25)
    rejected = {(r["src"], r["dst"]) for r in S.rejected_edges(edges, hist).collect()}
    evicted = [(r["src"], r["dst"]) for r in S.evicted_edges(hist).collect()]
    final = {(r["src"], r["dst"]) for r in S.final_sample(hist).collect()}
    assert len(evicted) == len(set(evicted))
    assert rejected | set(evicted) | final == set(first_batches(rows))
    assert not (rejected & set(evicted)) and not (final & set(evicted)) and not (rejected & final)


def test_estimate_is_exact_below_capacity_and_zero_when_empty(spark):
    rows = [(a, b) for a in range(8) for b in range(a + 1, 8)]
    df = spark.createDataFrame(rows, "src bigint, dst bigint")
    r = estimate_triangles(df, 400_000, 42).first()
    assert (r["total_edges"], r["sample_triangles"], r["xi"], r["estimate"]) == (28, 56, 1.0, 56)
    empty = estimate_triangles(spark.createDataFrame([], "src bigint, dst bigint"), 400_000, 42).collect()
    assert [tuple(x) for x in empty] == [(0, 0, 0, 1.0, 0)]


@pytest.mark.parametrize(
    "t, xi, by_result, by_factor",
    [(400_000, 1.0, 1000, 1000), (440_000, 1.331001, 1331, 1000), (480_000, 1.728002, 1728, 2000),
     (3_000_000, 421.877742, 421878, 422000)],
)
def test_scale_factor_and_rounding(spark, t, xi, by_result, by_factor):
    row = spark.range(1).select(scale_factor(F.lit(t), F.lit(400_000)).alias("xi")).select(
        "xi",
        scaled_estimate(F.col("xi"), F.lit(1000), "result").alias("r"),
        scaled_estimate(F.col("xi"), F.lit(1000), "factor").alias("f"),
    ).first()
    assert round(row["xi"], 6) == xi and row["r"] == by_result and row["f"] == by_factor


def test_priority_hash_matches_md5(spark):
    got = spark.range(1).select(S.priority_hash(42, F.lit(3), F.lit(8)).alias("h")).first()["h"]
    assert got == priority(42, 3, 8)


def test_capacity_below_three_is_refused():
    with pytest.raises(ValueError):
        S.check_capacity(2)
