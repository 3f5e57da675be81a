"""Fixed-size uniform edge samples and their history over ingestion batches.

The default sample of a graph with t distinct edges is the ``min(t, M)``
edges with the smallest ``(h, src, dst)``, where ``h`` is the seeded priority
of the edge. It is a uniform M-subset, like a classic reservoir, but it does
not depend on arrival order or batch boundaries, so a table job and a stream
agree exactly.

Taking the M smallest rows of a huge table naively funnels everything
through one task. Here a guard keeps only rows with ``h < g``, where
``g = 2**60 * (M + slack) / t``. Priorities of distinct edges are uniform, so
about ``M + slack`` rows pass, ``slack`` being ten standard deviations. The
exact rank is then taken among those rows only. If ever fewer than M rows
pass, the guard is widened, so the result stays exact.

For a history, the sample after batch b is drawn from the edges whose batch
is at most b. An edge can only enter a sample in its own batch (the
threshold only falls as t grows), so the guard of its own batch leaves about
``M * (1 + ln(t / M))`` edges, however many batches there are. The sample
after a batch ends at its M-th smallest priority. Counts per range of
priorities and batch tell in which range that is, so that only the edges of
this range are put in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.functions.hashing import HASH_SPACE, priority_hash, unit_hash
from trigon.operators.graph import _by

SLACK_SIGMAS = 10.0
MIN_CAPACITY = 3
BANDS = 64  # ranges of priorities per doubling; one near the end of a sample holds about a hundredth of it


def check_capacity(capacity: int | Column) -> int | Column:
    """The capacity of a sample; columns of capacities are checked where they come from."""
    if isinstance(capacity, Column):
        return capacity
    if int(capacity) < MIN_CAPACITY:
        raise ValueError(f"sample capacity must be at least {MIN_CAPACITY}, got {capacity}")
    return int(capacity)


def with_priority(edges: DataFrame, seed) -> DataFrame:
    """Adds the priority ``h`` of text ``seed:src:dst``."""
    return edges.withColumn("h", priority_hash(seed, F.col("src"), F.col("dst")))


def prefix_sizes(edges: DataFrame, by=None) -> DataFrame:
    """Per group and batch with new edges: ``batch_edges``, running ``total_edges``, its index.

    The window runs over the small per-batch table, never over the edges.
    """
    b = _by(by)
    per = edges.groupBy(*b, "batch_id").agg(F.count(F.lit(1)).alias("batch_edges"))
    w = Window.partitionBy(*b).orderBy("batch_id")
    return per.select(
        *b,
        "batch_id",
        (F.row_number().over(w) - 1).alias("batch_idx"),
        "batch_edges",
        F.sum("batch_edges").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total_edges"),
    ).withColumn("prev_total", F.col("total_edges") - F.col("batch_edges")).withColumn(
        "last_idx", F.max("batch_idx").over(Window.partitionBy(*b))
    )


def sample_guard(total: Column, capacity: int | Column, sigmas: float | None) -> Column:
    """The priority below which a sample of ``capacity`` out of ``total`` edges almost surely lies."""
    if sigmas is None:
        return F.lit(HASH_SPACE).cast("bigint")
    size = F.lit(capacity).cast("double")
    keep = size + sigmas * F.sqrt(size) + 2 * sigmas
    scaled = F.ceil(F.lit(float(HASH_SPACE)) * keep / total.cast("double"))
    return F.when(total <= capacity, F.lit(HASH_SPACE)).otherwise(F.least(F.lit(HASH_SPACE), scaled)).cast("bigint")


@dataclass
class SampleHistory:
    """Every edge that is ever in a sample, with the batches it stays in.

    ``members``: by..., src, dst, h, entry_idx, exit_idx. An edge is in the
    sample after the batch with index i (batches with new edges, numbered
    from 0) exactly when ``entry_idx <= i <= exit_idx``: the threshold only
    falls, so an edge that leaves never comes back. ``sizes`` is
    :func:`prefix_sizes` of the input.
    """

    members: DataFrame  # by..., src, dst, h, entry_idx, exit_idx, last_idx, grand_total (t of the group)
    sizes: DataFrame
    capacity: int | Column


def _with_exits(near: DataFrame, guards: DataFrame, m: int | Column, b: list[str]) -> DataFrame | None:
    """Adds ``exit_idx`` to the edges that are ever in a sample; None if a guard has left too few edges.

    ``near`` holds src, dst, h, entry_idx, last_idx and ``full_idx``, the last
    batch up to which all edges fit. ``guards`` has the guard of each later batch.
    """
    near = materialize(near.withColumn("band", F.floor(F.log2(F.col("h") + 1) * BANDS)))
    new = near.groupBy(*b, "band", F.col("entry_idx").alias("batch_idx")).agg(F.count(F.lit(1)).alias("new"))
    cells = near.groupBy(*b, "band").agg(F.first("last_idx").alias("last_idx"))
    cells = cells.select(*b, "band", F.explode(F.sequence(F.lit(0).cast("bigint"), "last_idx")).alias("batch_idx"))
    held = F.coalesce(F.sum("new").over(Window.partitionBy(*b, "band").orderBy("batch_idx")), F.lit(0))
    up_to = F.sum("held").over(Window.partitionBy(*b, "batch_idx").orderBy("band"))
    cells = cells.join(new, [*b, "band", "batch_idx"], "left").withColumn("held", held).withColumn("up_to", up_to)
    last_band = (F.col("up_to") >= m) & (F.col("up_to") - F.col("held") < m)
    ends = guards.join(cells.where(last_band), [*b, "batch_idx"]).select(
        *b, "batch_idx", "band", "guard", (m - F.col("up_to") + F.col("held")).alias("place")
    )
    key = F.struct("h", "src", "dst")
    rank = F.row_number().over(Window.partitionBy(*b, "batch_idx").orderBy("h", "src", "dst"))
    ranked = near.join(ends, [*b, "band"]).where(F.col("entry_idx") <= F.col("batch_idx")).withColumn("rank", rank)
    limits = materialize(ranked.where(F.col("rank") == F.col("place")).select(*b, "band", "batch_idx", "guard", key.alias("limit")))
    if limits.where(F.col("limit.h") < F.col("guard")).count() < guards.count():
        return None

    # Limits only fall, so an edge outlasts the batches whose limit lies in a higher range than its own.
    own = limits.groupBy(*b, "band").agg(
        F.max("batch_idx").alias("latest"), F.collect_list(F.struct("batch_idx", "limit")).alias("limits")
    )
    higher = Window.partitionBy(*b).orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = near.select(*b, "band").distinct().join(own, [*b, "band"], "left").select(
        *b, "band", "limits", F.max("latest").over(higher).alias("outlasted")
    )
    under = F.filter("limits", lambda x: key <= x["limit"])
    exit_idx = F.greatest("full_idx", "outlasted", F.array_max(F.transform(under, lambda x: x["batch_idx"])))
    return near.join(bands, [*b, "band"]).withColumn("exit_idx", exit_idx).where(F.col("exit_idx") >= F.col("entry_idx"))


def sample_history(edges: DataFrame, capacity: int | Column, by=None, sigmas: float = SLACK_SIGMAS) -> SampleHistory:
    """The priority sample after every batch with new edges, as membership ranges.

    ``edges`` holds distinct edges per group with ``batch_id`` (the edge's
    first batch) and priority ``h``. Groups of at most M edges keep them all.
    Of each larger group, only the ``M * (1 + ln(t / M))`` edges or so that pass
    the guard of their own batch are looked at.
    ``capacity`` may be one of the columns ``by``, so that groups differ in it.
    """
    m = check_capacity(capacity)
    b = _by(by)
    edges = materialize(edges.select(*b, "src", "dst", "h", "batch_id"))
    sizes = materialize(
        prefix_sizes(edges, b).withColumn("grand_total", F.max("total_edges").over(Window.partitionBy(*b)))
    )
    carried = [*b, "src", "dst", "h", "entry_idx", "exit_idx", "last_idx", "grand_total"]
    fits = F.col("total_edges") <= m
    while True:
        batches = sizes.select(
            *b, "batch_id", F.col("batch_idx").cast("bigint").alias("batch_idx"), F.col("last_idx").cast("bigint").alias("last_idx"),
            "grand_total", F.when(~fits, sample_guard(F.col("total_edges"), m, sigmas)).alias("guard"),
            F.max(F.when(fits, F.col("batch_idx"))).over(Window.partitionBy(*b)).cast("bigint").alias("full_idx"),
        )
        located = edges.join(batches.withColumnRenamed("batch_idx", "entry_idx"), [*b, "batch_id"])
        kept = located.where(F.col("grand_total") <= m).withColumn("exit_idx", F.col("last_idx")).select(*carried)
        near = located.where((F.col("grand_total") > m) & (F.col("guard").isNull() | (F.col("h") < F.col("guard"))))
        guards = batches.where(F.col("guard").isNotNull()).select(*b, "batch_idx", "guard")
        if guards.isEmpty():
            return SampleHistory(materialize(kept), sizes, m)
        dated = _with_exits(near.drop("guard", "batch_id"), guards, m, b)
        if dated is not None:
            return SampleHistory(materialize(kept.unionByName(dated.select(*carried))), sizes, m)
        sigmas = 4 * sigmas + SLACK_SIGMAS  # hardly ever: widen the guard


def final_sample(hist: SampleHistory, by=None) -> DataFrame:
    """The sample after the last batch: by..., src, dst, h."""
    b = _by(by)
    return hist.members.where(F.col("exit_idx") == F.col("last_idx")).select(*b, "src", "dst", "h")


def priority_sample(edges: DataFrame, capacity: int, seed, by=None) -> DataFrame:
    """The ``min(t, M)`` distinct edges with the smallest ``(h, src, dst)``: by..., src, dst, h.

    One sample of a whole graph is an ordered limit over the rows that pass the
    guard. Samples per group are those of a history with a single batch.
    """
    b = _by(by)
    if not b:
        m = check_capacity(capacity)
        hashed = materialize(with_priority(edges.select("src", "dst"), seed))
        total = hashed.count()
        sigmas = SLACK_SIGMAS
        near = hashed.where(F.col("h") < sample_guard(F.lit(total), m, sigmas))
        while near.count() < min(total, m):  # hardly ever: widen the guard
            sigmas *= 4
            near = hashed.where(F.col("h") < sample_guard(F.lit(total), m, sigmas))
        if total > m:
            near = materialize(near.orderBy("h", "src", "dst").limit(m))
        return near.withColumn("grand_total", F.lit(total).cast("bigint"))
    e = with_priority(edges.select(*b, "src", "dst"), seed).withColumn("batch_id", F.lit(0).cast("bigint"))
    return sample_history(e, capacity, b).members.select(*b, "src", "dst", "h", "grand_total")


def rejected_edges(edges: DataFrame, hist: SampleHistory, by=None) -> DataFrame:
    """Per batch, its new edges that the sample after that batch does not hold."""
    b = _by(by)
    return edges.select(*b, "batch_id", "src", "dst").join(
        hist.members.select(*b, "src", "dst"), [*b, "src", "dst"], "left_anti"
    ).select(*b, "batch_id", "src", "dst")


def evicted_edges(hist: SampleHistory, by=None) -> DataFrame:
    """Per batch, the edges of the previous sample that the new sample no longer holds."""
    b = _by(by)
    sizes = hist.sizes.select(*b, "batch_idx", "batch_id")
    return (
        hist.members.select(*b, "src", "dst", (F.col("exit_idx") + 1).alias("batch_idx"))
        .join(sizes, [*b, "batch_idx"])
        .select(*b, "batch_id", "src", "dst")
    )


def fill_sample(edges: DataFrame, capacity: int) -> DataFrame:
    """The first M edges in ``(batch_id, src, dst)`` order with their position ``seq``.

    Batches that fit entirely are numbered with a window per batch (at most M
    rows in all). Only the first ``M - s`` rows of the batch that crosses the
    capacity are needed, so they are taken with a bounded top-k.
    """
    m = check_capacity(capacity)
    sizes = prefix_sizes(edges)
    whole = sizes.where(F.col("total_edges") <= m).select("batch_id", "prev_total")
    w = Window.partitionBy("batch_id").orderBy("src", "dst")
    inside = edges.join(whole, "batch_id").select(
        "src", "dst", "batch_id", (F.col("prev_total") + F.row_number().over(w) - 1).alias("seq")
    )
    cross = sizes.where((F.col("prev_total") < m) & (F.col("total_edges") > m)).select(
        "batch_id", "prev_total"
    ).collect()
    if not cross:
        return inside
    batch_id, start = cross[0]["batch_id"], cross[0]["prev_total"]
    head = edges.where(F.col("batch_id") == batch_id).orderBy("src", "dst").limit(m - start)
    w2 = Window.orderBy("src", "dst")
    top = head.select("src", "dst", "batch_id", (F.lit(start) + F.row_number().over(w2) - 1).alias("seq"))
    return inside.unionByName(top)
