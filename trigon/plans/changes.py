"""Jobs over the insert/delete change log ``edge_changes``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.config import materialize, new_work_dir, written
from trigon.operators import changes as C
from trigon.operators import graph as G
from trigon.operators.components import connected_components
from trigon.operators.estimate import estimate_triangles
from trigon.sources.tables import edge_changes

CAPACITY = 400_000
SEED = 42
DELTA_CUTOFF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def apply_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current edge set after all inserts and deletes."""
    return C.apply_edge_changes(edge_changes(spark, data_dir))


def invalid_edge_changes(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Writes changes that cannot be applied, with the first reason, to a quarantine table and returns it."""
    out = quarantine_dir or new_work_dir(spark, "invalid_edge_changes")
    return written(C.invalid_changes(edge_changes(spark, data_dir)), out)


def component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connected component of the current graph: vertices, edges, triangles and two clustering measures."""
    edges = materialize(apply_edge_changes(spark, data_dir))
    vertices = (
        G.local_triangle_counts(edges)
        .join(G.degrees(edges), "vertex")
        .join(connected_components(edges).withColumnRenamed("node", "vertex"), "vertex")
        .withColumn("pairs", F.col("degree") * (F.col("degree") - 1) / 2)
    )
    clustering = F.when(F.col("pairs") > 0, F.col("triangles") / F.col("pairs")).otherwise(0.0)
    # Each edge has two endpoints and each triangle three vertices, all in one component.
    return vertices.groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices"),
        (F.sum("degree") / 2).cast("bigint").alias("edges"),
        (F.sum("triangles") / 3).cast("bigint").alias("triangles"),
        F.avg(clustering).alias("average_clustering"),
        F.when(F.sum("pairs") > 0, F.sum("triangles") / F.sum("pairs")).alias("transitivity"),
    )


def changes_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present edges and their triangles after all changes."""
    return G.triangle_count(apply_edge_changes(spark, data_dir))


def changes_local_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles per endpoint of a present edge after all changes."""
    return G.local_triangle_counts(apply_edge_changes(spark, data_dir))


def changes_triangle_estimate(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """The sampled estimate of the graph left after all changes."""
    return estimate_triangles(apply_edge_changes(spark, data_dir), capacity, seed)


def changes_exact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and triangles of the graph after each hour of the change log."""
    return C.hourly_graph(edge_changes(spark, data_dir))


def triangle_delta(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DELTA_CUTOFF) -> DataFrame:
    """Triangles gained and lost between the graph as of ``cutoff`` and the graph after all changes.

    Only triangles with at least one changed edge can differ, so each graph's
    triangles are listed with a flag on changed edges and kept when the flag
    is set; a triangle with several changed edges is listed once.
    """
    changes = edge_changes(spark, data_dir)
    before = C.apply_edge_changes(changes.where(F.col("changed_at") < F.lit(cutoff)))
    after = C.apply_edge_changes(changes)
    added = after.join(before, ["src", "dst"], "left_anti")
    removed = before.join(after, ["src", "dst"], "left_anti")

    def flagged(graph, changed):
        marks = changed.select("src", "dst", F.lit(1).alias("changed"))
        return graph.join(marks, ["src", "dst"], "left").select(
            "src", "dst", F.coalesce("changed", F.lit(0)).alias("changed")
        )

    gained = G.triangles_with_max(flagged(after, added), "changed").where(F.col("changed") == 1)
    lost = G.triangles_with_max(flagged(before, removed), "changed").where(F.col("changed") == 1)
    return gained.select("a", "b", "c", F.lit("gained").alias("change")).unionByName(
        lost.select("a", "b", "c", F.lit("lost").alias("change"))
    )
