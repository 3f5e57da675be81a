"""What the surroundings of vertices tell: how dense they are for their size, and how soon open triangles close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.operators.graph import degrees, local_triangle_counts, sorted_batches_of_triangles


def neighbourhood_density(edges: DataFrame) -> DataFrame:
    """Per vertex of a simple graph the edges among it and its neighbours, against what is usual for its degree.

    What is usual is a power of the degree, fitted to all vertices by least
    squares on logarithms; the same for all if all degrees are equal.
    """
    counts = local_triangle_counts(edges).join(degrees(edges), "vertex")
    points = materialize(counts.select("vertex", F.col("degree").cast("bigint").alias("degree"), "triangles"))
    x, n = F.log("degree"), F.col("degree") + F.col("triangles")
    slope = F.when(F.min("degree") < F.max("degree"), F.regr_slope(F.log(n), x)).otherwise(0.0)
    line = points.agg(slope.alias("slope"), F.avg(F.log(n)).alias("mean_y"), F.avg(x).alias("mean_x"))  # one row
    expected = F.exp(F.col("mean_y") + F.col("slope") * (x - F.col("mean_x")))
    return points.crossJoin(F.broadcast(line)).select("vertex", "degree", "triangles", expected.alias("expected_edges"), (n / expected).alias("ratio"))


def _opened_wedges(edges: DataFrame) -> DataFrame:
    """Pairs of edges with a common vertex, counted by the later of their batches, without listing them."""
    ends = edges.select("batch_id", F.explode(F.array("src", "dst")).alias("vertex"))
    per_vertex = ends.groupBy("vertex", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("vertex").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = per_vertex.select("batch_id", (F.col("n") * earlier + F.expr("n * (n - 1) div 2")).alias("opened"))
    return pairs.groupBy("batch_id").agg(F.sum("opened").alias("opened"))


def closure_rates(edges: DataFrame) -> DataFrame:
    """By age in batches, how many open triangles close, of those that were still open and old enough to be seen closing.

    ``edges`` is a simple graph with each edge's first ``batch_id``. An open
    triangle (two edges with a common vertex) counts unless its third edge was
    there when it opened. ``still_open`` is the share that stays open beyond
    that age. After counting, tables have a row per batch or pair of batches.
    """
    edges = materialize(edges)
    triangles = materialize(sorted_batches_of_triangles(edges))
    closings = triangles.where("last > middle").select(F.col("middle").alias("batch_id"), (F.col("last") - F.col("middle")).alias("age"), "triangles")
    # Once a triangle is complete, the pairs that its last edge makes were never open.
    never_open = triangles.select(F.col("last").alias("batch_id"), (-F.when(F.col("last") > F.col("middle"), 2).otherwise(3) * F.col("triangles")).alias("opened"))
    opened = _opened_wedges(edges).union(never_open).groupBy("batch_id").agg(F.sum("opened").alias("n"))
    latest = edges.agg(F.max("batch_id").alias("latest"))  # one row
    # Open triangles count from age 0, and are taken away after the age at which they close.
    # Both hold up to the last age at which their batch is old enough to be seen.
    counted = opened.select("batch_id", F.lit(0).cast("bigint").alias("age"), "n").union(closings.select("batch_id", F.col("age") + 1, -F.col("triangles")))
    ends = F.struct((F.col("latest") - F.col("batch_id") + 1).alias("age"), (-F.col("n")).alias("n"))
    steps = counted.crossJoin(F.broadcast(latest)).select(F.inline(F.array(F.struct("age", "n"), ends))).groupBy("age").agg(F.sum("n").alias("step"))
    by_age = Window.orderBy("age")  # over a row per age
    at_risk = (
        steps.join(closings.groupBy("age").agg(F.sum("triangles").alias("closed")), "age", "full")
        .select("age", F.sum("step").over(by_age).alias("at_risk"), "closed")
        .where("closed is not null")
    )
    rate = F.col("closed") / F.col("at_risk")
    still_open = F.product(1 - F.col("rate")).over(by_age)
    return at_risk.select("age", "at_risk", "closed", rate.alias("rate")).withColumn("still_open", still_open)
