"""Communities of vertices whose neighbourhoods are much alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.operators.components import connected_components
from trigon.operators.graph import degrees, edge_support

CORE_EDGES = 2


def strong_edges(edges: DataFrame) -> DataFrame:
    """Edges whose ends share at least half of their neighbours, by the cosine of the two sets with the ends themselves."""
    size = degrees(edges).select("vertex", (F.col("degree") + 1).cast("decimal(19,0)").alias("size"))
    sized = edges.join(size.toDF("src", "src_size"), "src").join(size.toDF("dst", "dst_size"), "dst")
    # An edge's ends share both ends and the third vertex of each of its triangles. Squares avoid rounding.
    shared = (F.coalesce("triangles", F.lit(0)) + 2).cast("decimal(18,0)")
    strong = 4 * shared * shared >= F.col("src_size") * F.col("dst_size")
    return sized.join(edge_support(edges), ["src", "dst"], "left").where(strong).select("src", "dst")


def communities(edges: DataFrame) -> DataFrame:
    """``vertex``, ``community`` (its least vertex, or null) and ``role`` for every vertex of a simple graph with src < dst.

    A vertex with two strong edges or more is a ``core``; cores joined by strong
    edges make a community, and a vertex with one strong edge to a core is a
    ``member``. Of the others, a ``bridge`` has neighbours in two communities
    or more, and the rest are ``outlier``.
    """
    edges = materialize(edges.select("src", "dst"))
    strong = materialize(strong_edges(edges))
    ends = strong.union(strong.select("dst", "src")).toDF("vertex", "core")
    cores = materialize(ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= CORE_EDGES).select("vertex"))
    among = strong.join(cores.toDF("src"), "src", "left_semi").join(cores.toDF("dst"), "dst", "left_semi").select("src", "dst")
    joined = connected_components(among).select(F.col("node").alias("vertex"), "component")
    # A core whose strong edges all lead to other vertices is a community with them.
    placed = materialize(cores.join(joined, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component")))
    members = ends.join(cores, "vertex", "left_anti").join(placed.toDF("core", "component"), "core").select("vertex", "component")
    inside = placed.withColumn("role", F.lit("core")).union(members.withColumn("role", F.lit("member")))
    names = inside.groupBy("component").agg(F.min("vertex").alias("community"))
    inside = materialize(inside.join(names, "component").select("vertex", "community", "role"))
    # One row per edge end; a hub's neighbours come down to the least and greatest community before they are shuffled.
    both = edges.union(edges.select("dst", "src")).toDF("vertex", "neighbor")
    near = both.join(inside.select(F.col("vertex").alias("neighbor"), F.col("community").alias("near")), "neighbor", "left")
    reach = near.groupBy("vertex").agg(F.min("near").alias("least"), F.max("near").alias("greatest"))
    outside = F.when(F.col("least") < F.col("greatest"), "bridge").otherwise("outlier")
    return reach.join(inside, "vertex", "left").select("vertex", "community", F.coalesce("role", outside).alias("role"))
