"""Triangle estimates from the priority sample, for one graph or after every batch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.functions.estimators import scale_factor, scaled_estimate
from trigon.functions.hashing import HASH_SPACE, priority_hash
from trigon.operators.graph import _by, canonical_edges, combine_rows, triangle_counts_by, triangle_counts_by_max
from trigon.operators.sampling import (
    SLACK_SIGMAS,
    SampleHistory,
    check_capacity,
    priority_sample,
    sample_guard,
    sample_history,
    with_priority,
)

REPORT_COLUMNS = ["total_edges", "sample_edges", "sample_triangles", "xi", "estimate"]


def phase(total, prev_total, capacity) -> F.Column:
    """'fill' while t <= M, 'top_up' for the batch that crosses M, then 'replace'."""
    return (
        F.when(total <= capacity, F.lit("fill"))
        .when(prev_total < capacity, F.lit("top_up"))
        .otherwise(F.lit("replace"))
    )


def _triangle_spans(hist: SampleHistory, by=None) -> DataFrame:
    """Triangles ever sampled, counted per (entry_idx, exit_idx) span.

    A triangle is in the sample after batch i when all three edges are, so it
    enters with its last edge (largest entry) and leaves with its first
    evicted edge (smallest exit). Triangles are listed once over the edges
    that are ever sampled, never once per batch.
    """
    b = _by(by)
    e = hist.members.select(*b, "src", "dst", "entry_idx", (-F.col("exit_idx")).alias("neg_exit"))
    spans = triangle_counts_by_max(e, ["entry_idx", "neg_exit"], b)
    return spans.select(*b, "entry_idx", (-F.col("neg_exit")).alias("exit_idx"), "triangles").where(
        F.col("entry_idx") <= F.col("exit_idx")
    )


def history_triangles(hist: SampleHistory, by=None) -> DataFrame:
    """Per batch with new edges: by..., batch_idx, sample_triangles, gained, lost.

    ``gained`` counts triangles entering at the batch and ``lost`` those that
    left at it; the running sum of their difference is the sample count.
    """
    b = _by(by)
    spans = _triangle_spans(hist, b)
    enter = spans.groupBy(*b, F.col("entry_idx").alias("batch_idx")).agg(F.sum("triangles").alias("gained"))
    leave = spans.groupBy(*b, (F.col("exit_idx") + 1).alias("batch_idx")).agg(F.sum("triangles").alias("lost"))
    w = Window.partitionBy(*b).orderBy("batch_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        hist.sizes.select(*b, "batch_idx")
        .join(enter, [*b, "batch_idx"], "left")
        .join(leave, [*b, "batch_idx"], "left")
        .select(
            *b,
            "batch_idx",
            F.coalesce("gained", F.lit(0)).cast("bigint").alias("gained"),
            F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"),
        )
        .withColumn("sample_triangles", F.sum(F.col("gained") - F.col("lost")).over(w).cast("bigint"))
    )


def estimate_history(edges: DataFrame, capacity: int, seed, rounding="result", by=None,
                     sigmas: float | None = SLACK_SIGMAS) -> DataFrame:
    """Report after each batch with new edges.

    ``edges``: distinct edges with their first ``batch_id``. Columns: by...,
    batch_id, batch_edges, total_edges, sample_edges, sample_triangles, xi,
    estimate, phase.
    """
    m = check_capacity(capacity)
    b = _by(by)
    hist = sample_history(with_priority(edges.select(*b, "src", "dst", "batch_id"), seed), m, b, sigmas)
    return report_from_history(hist, rounding, b)


def report_from_history(hist: SampleHistory, rounding="result", by=None, keep: Sequence[str] = ()) -> DataFrame:
    b = _by(by)
    m = hist.capacity
    xi = scale_factor("total_edges", F.lit(m))
    return (
        hist.sizes.join(history_triangles(hist, b), [*b, "batch_idx"])
        .select(
            *b,
            "batch_id",
            "batch_edges",
            "total_edges",
            F.least("total_edges", F.lit(m)).cast("bigint").alias("sample_edges"),
            "sample_triangles",
            xi.alias("xi"),
            scaled_estimate(xi, F.col("sample_triangles"), rounding).alias("estimate"),
            phase(F.col("total_edges"), F.col("prev_total"), m).alias("phase"),
            *keep,
        )
    )


def change_report(hist: SampleHistory, rounding="result") -> DataFrame:
    """The report after each batch, with the edges and triangles that the sample gained and lost at it."""
    entered = hist.members.groupBy(F.col("entry_idx").alias("batch_idx")).agg(F.count(F.lit(1)).alias("admitted"))
    left = hist.members.groupBy((F.col("exit_idx") + 1).alias("batch_idx")).agg(F.count(F.lit(1)).alias("evicted"))
    edges = hist.sizes.select("batch_idx", "batch_id").join(entered, "batch_idx", "left").join(left, "batch_idx", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("admitted", "evicted")]
    return report_from_history(hist, rounding, keep=["gained", "lost"]).join(edges.select("batch_id", *counts), "batch_id")


def estimate_triangles(edges: DataFrame, capacity: int, seed, rounding="result") -> DataFrame:
    """One report row for a whole graph of distinct edges (src < dst); zeros when it is empty."""
    m = check_capacity(capacity)
    sample = priority_sample(edges, m, seed)
    # The checkpointed sample carries t, so the edges are not scanned again to count them.
    counts = combine_rows(
        sample.agg(F.max("grand_total").alias("total_edges")),
        triangle_counts_by(sample.select("src", "dst")).select(F.col("triangles").alias("sample_triangles")),
    )
    xi = scale_factor("total_edges", F.lit(m))
    return counts.select(
        "total_edges",
        F.least("total_edges", F.lit(m)).cast("bigint").alias("sample_edges"),
        "sample_triangles",
        xi.alias("xi"),
        scaled_estimate(xi, F.col("sample_triangles"), rounding).alias("estimate"),
    )


def for_each(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Every row once per row of the small parameter table ``settings``, with its columns."""
    listed = settings.agg(F.collect_list(F.struct(*settings.columns)).alias("all")).select("all").scalar()
    return rows.withColumn("_all", listed).select(*rows.columns, F.inline("_all"))


def estimate_settings(edges: DataFrame, settings: DataFrame) -> DataFrame:
    """The report of :func:`estimate_triangles` for each row of ``settings`` (setting_id, capacity, seed, rounding).

    Samples of one seed are nested: a smaller one is the head of a larger one.
    So each seed has one ranked sample, and each triangle in it is found once,
    with the smallest capacity whose sample holds it.
    """
    settings, edges = materialize(settings), materialize(edges.select("src", "dst"))
    total = edges.count()
    seeds = settings.groupBy("seed").agg(F.array_sort(F.collect_set("capacity")).alias("capacities"))
    largest = F.element_at("capacities", -1)
    hashed = with_priority(for_each(edges, seeds), F.col("seed"))
    sigmas = SLACK_SIGMAS
    while True:
        near = materialize(hashed.where(F.col("h") < sample_guard(F.lit(total), largest, sigmas)))
        found = seeds.join(near.groupBy("seed").count(), "seed", "left")
        if found.where(F.coalesce("count", F.lit(0)) < F.least(F.lit(total), largest)).isEmpty():
            break
        sigmas *= 4  # hardly ever: widen the guard
    rank = F.row_number().over(Window.partitionBy("seed").orderBy("h", "src", "dst"))
    sampled = near.withColumn("rank", rank).withColumn("fits", F.get(F.filter("capacities", lambda c: c >= F.col("rank")), F.lit(0)))
    sampled = materialize(sampled.where(F.col("fits").isNotNull()).select("seed", "src", "dst", "fits"))
    counts = triangle_counts_by_max(sampled, "fits", ["seed"]).withColumnRenamed("seed", "of_seed")
    held = (F.col("seed") == F.col("of_seed")) & (F.col("fits") <= F.col("capacity"))
    tau = settings.join(counts, held, "left").groupBy(*settings.columns).agg(
        F.coalesce(F.sum("triangles"), F.lit(0)).cast("bigint").alias("sample_triangles")
    )
    t = F.lit(total).cast("bigint")
    xi = scale_factor(t, F.col("capacity"))
    return tau.select(
        *settings.columns,
        t.alias("total_edges"),
        F.least(t, F.col("capacity")).alias("sample_edges"),
        "sample_triangles",
        xi.alias("xi"),
        scaled_estimate(xi, F.col("sample_triangles"), F.col("rounding")).alias("estimate"),
    )


def sample_triangle_delta(hist: SampleHistory, by=None) -> DataFrame:
    """Per batch: sampled triangles before, gained through admitted edges, lost through evicted ones, after."""
    b = _by(by)
    return (
        hist.sizes.select(*b, "batch_idx", "batch_id")
        .join(history_triangles(hist, b), [*b, "batch_idx"])
        .select(
            *b,
            "batch_id",
            (F.col("sample_triangles") - F.col("gained") + F.col("lost")).alias("before"),
            "gained",
            "lost",
            F.col("sample_triangles").alias("after"),
        )
    )


def raw_row_estimate(rows: DataFrame, capacity: int, seed, rounding="result",
                     sigmas: float | None = SLACK_SIGMAS) -> DataFrame:
    """The estimate computed the way a job without de-duplication does.

    Every row with both endpoints counts toward t and takes a sample slot,
    repeats and self-loops included; the sample is the M rows with the
    smallest ``(h, src, dst)`` over the pairs as written, and its triangles are
    counted on the simple graph of the sampled pairs. Copies of a row are
    first collapsed into one pair with a multiplicity, so a pair repeated a
    million times is a single row when ranking.
    """
    m = check_capacity(capacity)
    valid = rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = (
        valid.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("h", priority_hash(seed, F.col("src"), F.col("dst")))
    )
    # Two numbers reach the driver: the row total and the number of distinct pairs.
    totals = pairs.agg(F.sum("n").alias("t"), F.count(F.lit(1)).alias("d")).collect()[0]
    t, d = int(totals["t"] or 0), int(totals["d"] or 0)
    sig = sigmas
    while True:
        guarded = sig is not None and d > m
        g = HASH_SPACE
        if guarded:
            keep = m + sig * math.sqrt(m) + 2 * sig
            g = min(HASH_SPACE, math.ceil(float(HASH_SPACE) * keep / d))
        cand = pairs.where(F.col("h") < F.lit(g))
        if not guarded or (cand.agg(F.sum("n")).collect()[0][0] or 0) >= min(t, m):
            break
        sig = None
    # At most about M + slack pairs pass the guard, so one ordered window is bounded.
    w = Window.orderBy("h", "src", "dst").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = cand.withColumn("_cum", F.sum("n").over(w)).where(F.col("_cum") - F.col("n") < m)
    simple = canonical_edges(taken.select("src", "dst"))
    tau = combine_rows(triangle_counts_by(simple).select(F.col("triangles").alias("sample_triangles")))
    xi = scale_factor(F.lit(t), F.lit(m))
    return tau.select(
        F.lit(t).cast("bigint").alias("total_edges"),
        F.lit(min(t, m)).cast("bigint").alias("sample_edges"),
        "sample_triangles",
        xi.alias("xi"),
        scaled_estimate(xi, F.col("sample_triangles"), rounding).alias("estimate"),
    )
