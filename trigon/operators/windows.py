"""Triangles within windows of batches or of event time.

Windows that don't overlap are separate graphs: rows are keyed by their window,
and the graph operators run with it as their grouping key. Of overlapping
windows, each edge keeps the ranges that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.operators import graph as G


def _per_window(rows: DataFrame, key: list[str]) -> DataFrame:
    windows = rows.select(*key).distinct()
    edges = G.canonical_edges(rows, key)
    n = edges.groupBy(*key).agg(F.count(F.lit(1)).alias("edges"))
    tri = G.triangle_counts_by(edges, key)
    return windows.join(n, key, "left").join(tri, key, "left").select(
        *key,
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
    )


def tumbling_batch_windows(rows: DataFrame, size: int = 4) -> DataFrame:
    """Window w holds batches size*w .. size*w + size - 1."""
    keyed = rows.select(
        (F.floor(F.col("batch_id") / size) * size).cast("bigint").alias("window_start"), "src", "dst"
    )
    return _per_window(keyed, ["window_start"]).select(
        "window_start", (F.col("window_start") + size - 1).alias("window_end"), "edges", "triangles"
    )


def sliding_batch_windows(rows: DataFrame, size: int = 4, slide: int = 1) -> DataFrame:
    """Window s holds batches s .. s + size - 1 for every start s (a multiple of slide) reaching a row.

    An edge is not copied into each of its windows: it keeps the ranges of
    windows that hold it, so wide windows cost no more than narrow ones.
    """
    # Windows are numbered by start / slide; each batch lies in the windows from ``start`` to before ``end``.
    held = [F.ceil((F.col("batch_id") - size + 1) / slide).alias("start"), (F.floor(F.col("batch_id") / slide) + 1).alias("end")]
    batches = rows.select("batch_id").distinct().select(*held).where(F.col("start") < F.col("end"))
    windows = batches.select(F.explode(F.sequence("start", F.col("end") - 1)).alias("window")).distinct()
    ranges = G.undirected(rows, keep=["batch_id"]).distinct().select("src", "dst", *held).where(F.col("start") < F.col("end"))
    in_order = Window.partitionBy("src", "dst").orderBy("start", "end")
    apart = F.coalesce((F.col("start") > F.lag("end").over(in_order)).cast("int"), F.lit(0))
    joined = ranges.withColumn("apart", apart).withColumn("part", F.sum("apart").over(in_order))
    spans = joined.groupBy("src", "dst", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    edges = materialize(spans.groupBy("src", "dst").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    first = (F.col("window") * slide).cast("bigint")
    return G.running_counts(windows, "window", edges).select(
        first.alias("window_start"), (first + size - 1).alias("window_end"), "edges", "triangles"
    )


def event_time_windows(rows: DataFrame, duration: str = "6 hours") -> DataFrame:
    """Tumbling event-time windows; late rows count in the window of their event time."""
    keyed = rows.where(F.col("event_time").isNotNull()).select(
        F.window("event_time", duration).alias("w"), "src", "dst"
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "src", "dst")
    return _per_window(keyed, ["window_start", "window_end"])
