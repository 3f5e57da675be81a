"""Jobs over the typed edge stream ``edge_events``.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame; jobs that sample or write do that work when they are called. M = 400,000 and seed 42 are the defaults of the estimator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.config import materialize, new_work_dir, written
from trigon.functions.estimators import scale_factor
from trigon.operators import graph as G
from trigon.operators import sampling as S
from trigon.operators.communities import communities
from trigon.operators.estimate import (
    REPORT_COLUMNS,
    estimate_history as _estimate_history,
    estimate_triangles as _estimate_triangles,
    history_triangles,
    phase,
    raw_row_estimate,
    report_from_history,
    sample_triangle_delta as _sample_triangle_delta,
)
from trigon.operators.neighbourhoods import closure_rates, neighbourhood_density
from trigon.operators.suggestions import suggest_links as _suggest_links
from trigon.operators.truss import truss_numbers
from trigon.sources.tables import edge_events

CAPACITY = 400_000
SEED = 42


def _edges(spark, data_dir) -> DataFrame:
    return G.canonical_edges(edge_events(spark, data_dir).select("src", "dst"))


def _batched_edges(spark, data_dir) -> DataFrame:
    return G.first_batch_edges(edge_events(spark, data_dir).select("src", "dst", "batch_id"))


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple undirected graph of the stream: one row per pair, src < dst."""
    return _edges(spark, data_dir)


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every endpoint of a row with both endpoints set, self-loops included."""
    return G.vertex_set(edge_events(spark, data_dir).select("src", "dst"))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex with its ascending array of distinct neighbours."""
    return G.adjacency_lists(_edges(spark, data_dir))


def local_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles containing each vertex, 0 for vertices in none (self-loop-only vertices too)."""
    rows = edge_events(spark, data_dir).select("src", "dst")
    return G.local_triangle_counts(G.canonical_edges(rows), G.vertex_set(rows))


def exact_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct edges and triangles of the whole stream."""
    return G.triangle_count(_edges(spark, data_dir))


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each triangle once as a < b < c."""
    return G.list_triangles(_edges(spark, data_dir))


def top_local_triangle_vertices(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k vertices in the most triangles, ties by vertex id, ranked from 1.

    The top-k runs as a bounded ordered limit (k rows per task), and the rank
    is numbered over those k rows only.
    """
    from pyspark.sql import Window

    counts = G.local_triangle_counts(_edges(spark, data_dir)).where(F.col("triangles") > 0)
    top = counts.orderBy(F.desc("triangles"), "vertex").limit(k)
    w = Window.orderBy(F.desc("triangles"), "vertex")
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "vertex", "triangles")


def truss_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge the strongest k-truss that holds it, which tells dense communities from loose ties."""
    return truss_numbers(_edges(spark, data_dir))


def suggest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex the ten vertices that share the most neighbours with it and are not joined to it yet."""
    return _suggest_links(_edges(spark, data_dir))


def unusual_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex how dense its neighbourhood is against what is usual for its degree, to find link farms and spammers."""
    return neighbourhood_density(_edges(spark, data_dir))


def structural_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex its community of accounts that share neighbours, and whether it is at its core, bridges some or stands apart."""
    return communities(_edges(spark, data_dir))


def triadic_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """By age in batches, how many of the vertex pairs with a common neighbour become joined themselves."""
    return closure_rates(_batched_edges(spark, data_dir))


def hub_triangle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub (degree squared at least twice the number of edges) its degree and its share of all triangles."""
    edges = materialize(_edges(spark, data_dir))
    total = G.triangle_count(edges).withColumnRenamed("triangles", "all_triangles").first()
    hubs = G.degrees(edges).where(F.col("degree") * F.col("degree") >= 2 * total["edges"])
    share = F.col("triangles") / F.lit(float(total["all_triangles"])) if total["all_triangles"] else F.lit(None).cast("double")
    return G.local_triangle_counts(edges).join(hubs, "vertex").select(
        "vertex", F.col("degree").cast("bigint").alias("degree"), "triangles", share.alias("share")
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: rows, usable rows, vertices, edges, triangles, vertices in triangles."""
    rows = edge_events(spark, data_dir).select("src", "dst")
    edges = G.canonical_edges(rows)
    local = G.local_triangle_counts(edges)
    return G.combine_rows(
        rows.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(G.usable_rows(rows), 1)).alias("usable_rows"),
        ),
        G.vertex_set(rows).agg(F.count(F.lit(1)).alias("vertices")),
        edges.agg(F.count(F.lit(1)).alias("edges")),
        G.triangle_counts_by(edges),
        local.agg(F.count(F.when(F.col("triangles") > 0, 1)).alias("triangle_vertices")),
    ).select("rows", "usable_rows", "vertices", "edges", "triangles", "triangle_vertices")


def closing_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each triangle with the batch of the edge that completed it (the largest of its three)."""
    return G.triangles_with_max(_batched_edges(spark, data_dir), "batch_id")


def exact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch with new edges: new and total edges, new and total triangles."""
    from pyspark.sql import Window

    edges = _batched_edges(spark, data_dir)
    sizes = S.prefix_sizes(edges)
    closed = G.triangle_counts_by_max(edges, "batch_id").withColumnRenamed("triangles", "closed")
    # A triangle closes in a batch with new edges (its last edge is new there).
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sizes.join(closed, "batch_id", "left")
        .select(
            "batch_id",
            "batch_edges",
            "total_edges",
            F.coalesce("closed", F.lit(0)).cast("bigint").alias("new_triangles"),
        )
        .withColumn("triangles", F.sum("new_triangles").over(w).cast("bigint"))
    )


def batch_stats(spark: SparkSession, data_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Per batch present in the stream: rows, new edges, running total, sample size, phase."""
    from pyspark.sql import Window

    events = edge_events(spark, data_dir)
    rows = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    new = G.first_batch_edges(events.select("src", "dst", "batch_id")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("batch_edges")
    )
    w = Window.orderBy("batch_id")
    t = F.sum("batch_edges").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (
        rows.join(new, "batch_id", "left")
        .select("batch_id", "rows", F.coalesce("batch_edges", F.lit(0)).cast("bigint").alias("batch_edges"))
        .withColumn("total_edges", t.cast("bigint"))
    )
    prev = F.coalesce(F.lag("total_edges").over(w), F.lit(0))
    return out.select(
        "batch_id",
        "rows",
        "batch_edges",
        "total_edges",
        F.least("total_edges", F.lit(capacity)).cast("bigint").alias("sample_edges"),
        phase(F.col("total_edges"), prev, capacity).alias("phase"),
    )


def duplicate_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, null rows, self-loop rows, new edges and rows repeating a known edge."""
    events = edge_events(spark, data_dir)
    counts = events.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("src").isNull() | F.col("dst").isNull(), 1)).alias("null_rows"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loop_rows"),
    )
    new = G.first_batch_edges(events.select("src", "dst", "batch_id")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("new_edges")
    )
    return counts.join(new, "batch_id", "left").select(
        "batch_id",
        "rows",
        "null_rows",
        "self_loop_rows",
        F.coalesce("new_edges", F.lit(0)).cast("bigint").alias("new_edges"),
        (F.col("rows") - F.col("null_rows") - F.col("self_loop_rows") - F.coalesce("new_edges", F.lit(0)))
        .cast("bigint")
        .alias("repeat_rows"),
    )


def invalid_edge_events(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Writes events that cannot be graph edges, with reason 'null_endpoint' or 'self_loop', to a quarantine
    table and returns it."""
    events = edge_events(spark, data_dir)
    reason = F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_endpoint")).when(
        F.col("src") == F.col("dst"), F.lit("self_loop")
    )
    rejected = events.select("event_id", "batch_id", "src", "dst", "ingest_time", reason.alias("reason"))
    out = quarantine_dir or new_work_dir(spark, "invalid_edge_events")
    return written(rejected.where(F.col("reason").isNotNull()), out)


def priority_sample(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """The reproducible uniform sample of min(t, M) distinct edges, with priorities."""
    return S.priority_sample(_edges(spark, data_dir), capacity, seed).select("src", "dst", "h")


def sample_local_triangle_counts(spark: SparkSession, data_dir: str, capacity: int = CAPACITY,
                                 seed=SEED) -> DataFrame:
    """Triangles per endpoint of a sample edge, counted inside the sample."""
    sample = S.priority_sample(_edges(spark, data_dir), capacity, seed).select("src", "dst")
    return G.local_triangle_counts(sample)


def estimate_triangles(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED,
                       rounding: str = "result") -> DataFrame:
    """One row: t, sample size, sampled triangles, scale factor and estimate."""
    return _estimate_triangles(_edges(spark, data_dir), capacity, seed, rounding)


def estimate_triangles_factor_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimate with the scale factor rounded before it multiplies the sampled count."""
    return estimate_triangles(spark, data_dir, rounding="factor")


def estimate_triangles_raw_counts(spark: SparkSession, data_dir: str, capacity: int = CAPACITY,
                                  seed=SEED) -> DataFrame:
    """The estimate without de-duplication: raw rows count toward t and take sample slots."""
    return raw_row_estimate(edge_events(spark, data_dir).select("src", "dst"), capacity, seed)


def approx_triangle_count(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Bounded-memory estimate from a uniform sample of min(t, M) edges, unrounded."""
    rep = _estimate_triangles(_edges(spark, data_dir), capacity, seed)
    return rep.select(
        "total_edges",
        "sample_edges",
        (F.col("xi") * F.col("sample_triangles").cast("double")).alias("estimate"),
    )


def fill_sample(spark: SparkSession, data_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """The first M edges in (batch, src, dst) order with their position."""
    return S.fill_sample(_batched_edges(spark, data_dir), capacity)


def _history(spark, data_dir, capacity, seed):
    edges = _batched_edges(spark, data_dir)
    return edges, S.sample_history(S.with_priority(edges, seed), capacity)


def estimate_history(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Per batch with new edges: the report the streaming estimator writes after it."""
    return _estimate_history(_batched_edges(spark, data_dir), capacity, seed).select(
        "batch_id", "batch_edges", "total_edges", "sample_edges", "sample_triangles", "xi", "estimate", "phase"
    )


def history_accuracy(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Per batch with new edges: running estimate, exact count so far, relative error."""
    est = estimate_history(spark, data_dir, capacity, seed).select("batch_id", "total_edges", "estimate")
    exact = exact_history(spark, data_dir).select("batch_id", F.col("triangles").alias("exact"))
    return est.join(exact, "batch_id").select(
        "batch_id",
        "total_edges",
        "estimate",
        "exact",
        F.when(F.col("exact") != 0, (F.col("estimate") - F.col("exact")) / F.col("exact").cast("double"))
        .alias("relative_error"),
    )


def rejected_edges(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Per batch, its new edges that the sample after it does not hold."""
    edges, hist = _history(spark, data_dir, capacity, seed)
    return S.rejected_edges(edges, hist)


def evicted_edges(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Per batch, the sample edges that it pushed out."""
    _, hist = _history(spark, data_dir, capacity, seed)
    return S.evicted_edges(hist)


def sample_triangle_delta(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Per batch: sampled triangles before, gained, lost and after."""
    _, hist = _history(spark, data_dir, capacity, seed)
    return _sample_triangle_delta(hist)


def _bernoulli(spark, data_dir, capacity, seed, rounding="factor"):
    from trigon.operators.bernoulli import bernoulli_history

    return bernoulli_history(_batched_edges(spark, data_dir), capacity, seed, rounding)


def admit_edges(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Per replace-phase batch, the new edges admitted with probability M / t."""
    from trigon.operators.bernoulli import admit_edges as _admit

    return _admit(_batched_edges(spark, data_dir), capacity, seed)


def evict_edges(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Per replace-phase batch, the k sample edges evicted for its k admitted ones."""
    return _bernoulli(spark, data_dir, capacity, seed).evicted


def bernoulli_sample(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """The fill / top-up / replace sample after the last batch."""
    return _bernoulli(spark, data_dir, capacity, seed).sample


def estimate_history_bernoulli(spark: SparkSession, data_dir: str, capacity: int = CAPACITY,
                               seed=SEED) -> DataFrame:
    """Per batch with new edges: the fill/top-up/replace report, with the scale factor rounded first."""
    return _bernoulli(spark, data_dir, capacity, seed, "factor").report
