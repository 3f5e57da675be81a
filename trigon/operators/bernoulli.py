"""The fill / top-up / replace reservoir sampler (micro-batch TRIÈST-BASE).

While the sample has room, a batch is appended whole; the batch that
crosses the capacity contributes only its first ``M - s`` edges in
``(src, dst)`` order. Once full, each new edge of a batch is admitted with
probability ``M / t`` and exactly ``k`` uniformly chosen sample edges are
evicted for the ``k`` admitted ones. Randomness comes from seeded hashes of
the edge (and of the batch for evictions), so reruns agree.

Eviction depends on the sample left by the previous batch. A stream applies
one batch after another; each step touches at most M sample rows plus the
batch's own edges. A history finds the evictions of all batches together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.functions.hashing import guard_digits, priority_below, priority_hash, unit_hash
from trigon.operators.estimate import report_from_history
from trigon.operators.sampling import (
    SLACK_SIGMAS,
    SampleHistory,
    check_capacity,
    evicted_edges,
    fill_sample,
    prefix_sizes,
    sample_guard,
)

SAMPLE_SCHEMA = "src bigint, dst bigint"


def admission(seed) -> F.Column:
    """u in [0, 1) of the edge, compared with M / t to admit it."""
    return unit_hash(seed, F.lit("admit"), F.col("src"), F.col("dst"))


def admit_edges(edges: DataFrame, capacity: int, seed, seen: int = 0) -> DataFrame:
    """Edges of replace-phase batches admitted with probability M / t: batch_id, src, dst.

    ``seen`` edges came before those given.
    """
    m = check_capacity(capacity)
    sizes = prefix_sizes(edges).where(F.col("prev_total") + seen >= m).select("batch_id", (F.col("total_edges") + seen).alias("total_edges"))
    return (
        edges.join(sizes, "batch_id")
        .where(admission(seed) < F.lit(float(m)) / F.col("total_edges").cast("double"))
        .select("batch_id", "src", "dst")
    )


def evict_edges(sample: DataFrame, k: int, seed, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Removes exactly ``k`` uniformly chosen rows; returns (survivors, evicted).

    The evicted rows are the k smallest hashes of ``seed:evict:batch:src:dst``,
    taken with a bounded ordered limit.
    """
    h = priority_hash(seed, F.lit("evict"), F.lit(batch_id), F.col("src"), F.col("dst"))
    evicted = sample.select("src", "dst", h.alias("_h")).orderBy("_h", "src", "dst").limit(k).select("src", "dst")
    return sample.join(evicted, ["src", "dst"], "left_anti"), evicted


def bernoulli_step(sample: DataFrame, batch: DataFrame, s: int, t_prev: int, capacity: int, seed,
                   batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """Applies one batch of new edges: returns (sample, admitted, evicted, phase).

    ``s`` is the current sample size and ``t_prev`` the edges seen before the batch.
    """
    m = check_capacity(capacity)
    empty = batch.sparkSession.createDataFrame([], SAMPLE_SCHEMA)
    n = batch.count()
    t = t_prev + n
    if s + n <= m:
        return sample.unionByName(batch.select("src", "dst")), batch.select("src", "dst"), empty, "fill"
    if s < m:
        head = batch.select("src", "dst").orderBy("src", "dst").limit(m - s)
        return sample.unionByName(head), head, empty, "top_up"
    admitted = batch.where(admission(seed) < F.lit(float(m) / t)).select("src", "dst")
    admitted = materialize(admitted)
    k = admitted.count()
    if k == 0:
        return sample, admitted, empty, "replace"
    if k > m:
        # More admitted edges than slots: keep the M with the smallest eviction hashes.
        admitted, _ = evict_edges(admitted, k - m, seed, batch_id)
        k = m
    kept, evicted = evict_edges(sample, k, seed, batch_id)
    return kept.unionByName(admitted), admitted, evicted, "replace"


@dataclass
class BernoulliRun:
    sample: DataFrame
    report: DataFrame
    admitted: DataFrame
    evicted: DataFrame
    history: SampleHistory


def _eviction_chances(entered: DataFrame, admitted: DataFrame, sizes: DataFrame, m: int, seed, sigmas: float) -> DataFrame:
    """``entered`` with ``chances``: the later batches, in order, whose eviction hash of the edge is low enough to matter.

    A batch evicts the ``k`` lowest of M uniform hashes, so only hashes below
    about ``k / M`` are kept.
    """
    turns = admitted.groupBy("batch_id").agg(F.count(F.lit(1)).alias("k")).join(sizes, "batch_id").select(
        F.concat_ws(":", F.lit(seed).cast("string"), F.lit("evict"), F.col("batch_id").cast("string")).alias("turn_text"),
        F.col("batch_idx").alias("turn"), "k", guard_digits(sample_guard(F.lit(m), F.col("k"), sigmas)).alias("guard"),
    )
    # Each edge meets each later batch, so all that depends on one of them alone is made before they meet.
    texts = entered.select("src", "dst", "entry_idx", F.concat_ws(":", F.col("src").cast("string"), F.col("dst").cast("string")).alias("edge_text"))
    text = F.col("turn_text"), F.col("edge_text")
    # The edges of a few early batches meet most later ones, so edges are spread out first.
    low = texts.repartition("src", "dst").join(F.broadcast(turns), (F.col("turn") > F.col("entry_idx")) & priority_below(F.col("guard"), *text))
    low = low.withColumn("h", priority_hash(*text))
    chances = low.groupBy("src", "dst").agg(F.array_sort(F.collect_list(F.struct("turn", "h", "k"))).alias("chances"))
    return entered.join(chances, ["src", "dst"], "left")


def _with_evictions(entered: DataFrame, admitted: DataFrame, sizes: DataFrame, m: int, seed) -> DataFrame:
    """Adds ``turn``, the index of the batch that evicts the edge (null if none does).

    Each batch evicts up to a limit, its k-th lowest hash among the edges still
    there, which depends on the limits before it. All limits are found
    together: starting from none, they are taken anew from the edges that the
    last limits leave, until they stay as they are. The first batch is right
    at once and each later one as soon as those before it are; as a rule all
    are after some ten rounds, however many batches there are.
    """
    wanted = {r["batch_idx"]: r["k"] for r in admitted.join(sizes, "batch_id").groupBy("batch_idx").agg(F.count(F.lit(1)).alias("k")).collect()}
    in_order = Window.partitionBy("turn").orderBy("h", "src", "dst")
    key = F.struct("h", "src", "dst")
    sigmas = SLACK_SIGMAS
    while True:
        held = materialize(_eviction_chances(entered, admitted, sizes, m, seed, sigmas))
        dated, last = held.withColumn("turn", F.lit(None).cast("int")), None
        while True:
            left = dated.select("src", "dst", F.col("turn").alias("out"), F.inline("chances")).where("out is null or turn <= out")
            lowest = left.withColumn("rank", F.row_number().over(in_order)).where("rank <= k")
            limits = materialize(lowest.groupBy("turn").agg(F.max(key).alias("limit"), F.count(F.lit(1)).alias("n")))
            found = {r["turn"]: r for r in limits.collect()}
            if found == last:
                break
            last = found
            by_turn = limits.agg(F.map_from_entries(F.collect_list(F.struct("turn", "limit"))).alias("limits")).select("limits").scalar()
            low = F.filter("chances", lambda c: F.struct(c["h"], F.col("src"), F.col("dst")) <= F.col("limits")[c["turn"]])
            dated = held.withColumn("limits", by_turn).withColumn("turn", F.get(low, F.lit(0))["turn"]).drop("limits")
        if {turn: r["n"] for turn, r in found.items()} == wanted:
            return dated.drop("chances")
        sigmas = 4 * sigmas + SLACK_SIGMAS  # hardly ever: widen the guard


def bernoulli_history(
    edges: DataFrame, capacity: int, seed, rounding: str = "factor", before: DataFrame | None = None, seen: int = 0
) -> BernoulliRun:
    """Runs the sampler over the batches of ``edges`` (distinct edges with their first batch_id).

    The result is that of :func:`bernoulli_step` applied batch by batch. Which
    edges enter is known from the sizes of the batches alone; about
    ``M * (1 + ln(t / M))`` do. When each of them leaves is found for all
    batches together, and each triangle among them is listed once with the
    span in which it is sampled.

    A run can go on from an earlier one, given the sample ``before`` that it left
    and the number of edges ``seen`` until then. That sample then counts as a
    first batch, with a ``batch_id`` of -1.
    """
    m = check_capacity(capacity)
    new = edges = materialize(edges.select("src", "dst", "batch_id"))
    if before is not None:
        edges = materialize(before.select("src", "dst", F.lit(-1).cast("bigint").alias("batch_id")).unionByName(new))
    gone = seen - min(seen, m)  # seen, and no longer in the sample
    totals = {name: F.col(name) + gone for name in ("total_edges", "prev_total")}
    sizes = materialize(prefix_sizes(edges).withColumns(totals))
    slot = F.row_number().over(Window.partitionBy("batch_id").orderBy(F.desc("h"), F.desc("src"), F.desc("dst")))
    h = priority_hash(seed, F.lit("evict"), F.col("batch_id"), F.col("src"), F.col("dst"))
    # A batch that admits more edges than there are slots keeps M of them.
    admitted = admit_edges(new, m, seed, seen).withColumn("h", h).withColumn("slot", slot).where(F.col("slot") <= m)
    admitted = materialize(admitted.select("batch_id", "src", "dst"))
    entered = fill_sample(edges, m).select("batch_id", "src", "dst").unionByName(admitted)
    entered = materialize(entered.join(sizes, "batch_id").select("src", "dst", F.col("batch_idx").alias("entry_idx"), "last_idx"))
    dated = _with_evictions(entered, admitted, sizes, m, seed)
    members = materialize(dated.withColumn("exit_idx", F.coalesce(F.col("turn") - 1, "last_idx")).drop("turn"))
    history = SampleHistory(members, sizes, m)
    return BernoulliRun(
        members.where("exit_idx = last_idx").select("src", "dst"), report_from_history(history, rounding), admitted, evicted_edges(history), history
    )
