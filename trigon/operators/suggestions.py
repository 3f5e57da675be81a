"""Suggests new links: the vertices that share the most neighbours with a vertex.

A shared neighbour of low degree is found by pairing up its neighbours, which
makes few pairs. A hub's neighbours are never paired up. What two vertices
share among the hubs depends only on which hubs each one is joined to, and most
vertices have one of a few such sets. So hubs are compared set by set, and each
set gets one short list of best vertices that serves all vertices that have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.operators.graph import degrees

# Vertices above this degree are hubs. Lists are a little longer; up to 1,000 rows, Spark cuts them before it shuffles.
HUB_DEGREE = 900


def _first(rows: DataFrame, by: str, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each group, numbered from 1 in ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= n)


def _near_low_degree(ends: DataFrame, hubs_of: DataFrame) -> DataFrame:
    """All pairs with a shared neighbour that is no hub, smaller id first, and how many neighbours they share in all."""
    none = F.array().cast("array<bigint>")
    known = ends.where("not is_hub").join(hubs_of, "vertex", "left")
    lists = known.groupBy("neighbor").agg(F.collect_list(F.struct("vertex", F.coalesce("hubs", none).alias("hubs"))).alias("around"))
    pairs = lists.select(F.explode("around").alias("a"), "around").select("a", F.explode("around").alias("b")).where("a.vertex < b.vertex")
    shared_hubs = F.size(F.array_intersect("a.hubs", "b.hubs"))
    return (
        pairs.select(F.col("a.vertex").alias("vertex"), F.col("b.vertex").alias("suggested"), shared_hubs.alias("shared_hubs"))
        .groupBy("vertex", "suggested")
        .agg((F.count(F.lit(1)) + F.max("shared_hubs")).alias("common_neighbours"))
    )


def _near_hubs(hubs_of: DataFrame, degree: DataFrame, k: int, hub_degree: int) -> DataFrame:
    """For vertices that are no hubs, the best pairs by shared hubs, with enough to spare for neighbours among them."""
    longest = hub_degree + 1 + k  # a vertex can find itself and all its neighbours before the first new one
    members = _first(hubs_of, "hubs", ["vertex"], longest).select(F.col("hubs").alias("their_hubs"), F.col("vertex").alias("suggested"))
    sets = hubs_of.select("hubs").distinct().select("hubs", F.explode("hubs").alias("hub"))
    overlaps = sets.join(sets.withColumnRenamed("hubs", "their_hubs"), "hub").groupBy("hubs", "their_hubs").agg(F.count(F.lit(1)).alias("shared"))
    best = _first(overlaps.join(members, "their_hubs"), "hubs", [F.desc("shared"), "suggested"], longest)
    lists = best.groupBy("hubs").agg(F.array_sort(F.collect_list(F.struct("rank", "suggested", "shared"))).alias("best"))
    asking = hubs_of.join(degree.where(F.col("degree") <= hub_degree), "vertex")
    needed = F.slice("best", F.lit(1), (F.col("degree") + 1 + k).cast("int"))
    return asking.join(lists, "hubs").select("vertex", F.explode(needed).alias("b")).select(
        "vertex", "b.suggested", F.col("b.shared").alias("common_neighbours")
    )


def _hubs_near_hubs(ends: DataFrame, hubs: DataFrame) -> DataFrame:
    """For hubs, every vertex that shares a hub with them, and how many hubs they share."""
    through = ends.where("is_hub")
    return (
        through.join(hubs.withColumnRenamed("neighbor", "vertex"), "vertex", "left_semi")
        .select("vertex", "neighbor")
        .join(through.select("neighbor", F.col("vertex").alias("suggested")), "neighbor")
        .where("vertex != suggested")
        .groupBy("vertex", "suggested")
        .agg(F.count(F.lit(1)).alias("common_neighbours"))
    )


def suggest_links(edges: DataFrame, k: int = 10, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Per vertex the ``k`` vertices that share the most neighbours with it and are not joined to it yet.

    ``edges`` is a simple graph. Ties go to the smaller id; vertices without a
    candidate have no row. The result does not depend on ``hub_degree``, which
    weighs pairs around other vertices (at most that many per edge) against
    sets of hubs to compare (the more hubs, the more sets).
    """
    edges = edges.select("src", "dst")
    degree = materialize(degrees(edges))
    hubs = degree.where(F.col("degree") > hub_degree).select(F.col("vertex").alias("neighbor"), F.lit(True).alias("is_hub"))
    both = edges.toDF("vertex", "neighbor").union(edges.select("dst", "src"))
    ends = materialize(both.join(hubs, "neighbor", "left").select("vertex", "neighbor", F.coalesce("is_hub", F.lit(False)).alias("is_hub")))
    hubs_of = materialize(ends.where("is_hub").groupBy("vertex").agg(F.array_sort(F.collect_list("neighbor")).alias("hubs")))
    # Pairs around other vertices come once. Those already joined are left out before the rest is turned both ways.
    joined = edges.select(F.least("src", "dst").alias("vertex"), F.greatest("src", "dst").alias("suggested"))
    around = _near_low_degree(ends, hubs_of).join(joined, ["vertex", "suggested"], "left_anti")
    ways = [F.struct(F.col(x).alias("vertex"), F.col(y).alias("suggested"), "common_neighbours") for x, y in (("vertex", "suggested"), ("suggested", "vertex"))]
    through = _near_hubs(hubs_of, degree, k, hub_degree).union(_hubs_near_hubs(ends, hubs)).where("vertex != suggested")
    through = through.join(ends.select("vertex", F.col("neighbor").alias("suggested")), ["vertex", "suggested"], "left_anti")
    # Pairs by shared hubs may share others too; then the first part has their full number, which is larger.
    # A pair that one of the parts counts too low only moves down there, so the best of all are among the best of each.
    order = [F.desc("common_neighbours"), "suggested"]
    found = _first(around.select(F.inline(F.array(*ways))), "vertex", order, k).union(_first(through, "vertex", order, k))
    counted = found.groupBy("vertex", "suggested").agg(F.max("common_neighbours").alias("common_neighbours"))
    best = _first(counted, "vertex", order, k)
    return best.select("vertex", F.col("rank").cast("bigint").alias("rank"), "suggested", "common_neighbours")
