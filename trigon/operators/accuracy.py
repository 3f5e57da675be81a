"""How far a triangle estimate from a sample of a given size will miss, known before any sample is drawn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.functions.estimators import scale_factor
from trigon.operators.graph import combine_rows, edge_support


def triangle_overlap(edges: DataFrame) -> DataFrame:
    """One row: ``edges``, ``triangles``, and ``overlaps``, the pairs of triangles that share an edge."""
    n = F.col("triangles")
    counts = edge_support(edges).agg((F.sum(n) / 3).alias("triangles"), (F.sum(n * (n - 1)) / 2).alias("overlaps"))
    return combine_rows(edges.agg(F.count(F.lit(1)).alias("edges")), counts)


def _all_sampled(n: int, m: Column, t: Column) -> Column:
    """The probability that ``n`` given edges are all among ``m`` of ``t`` edges."""
    return reduce(lambda a, b: a * b, [(m - i) / F.greatest(t - i, F.lit(1)) for i in range(n)])


def estimate_spread(m: Column, t: Column, triangles: Column, overlaps: Column) -> Column:
    """The standard deviation of the scaled triangle estimate over all samples of ``m`` of ``t`` edges; ``m`` is 3 or more.

    It follows from how many edges two triangles have together: three if they
    are the same, five if they share one, else six.
    """
    three, five, six = (_all_sampled(n, m, t) for n in (3, 5, 6))
    # six / three² - 1, written so that close numbers are not subtracted.
    a, b, c = (3 * (t - m) / ((t - 3 - i) * (m - i)) for i in range(3))
    dependence = F.when(m < 6, -1.0).otherwise(a * b + a * c + b * c - a - b - c - a * b * c)
    variance = triangles * (three - six) + 2 * overlaps * (five - six) + (triangles * three) * (triangles * three) * dependence
    return F.when(m >= t, 0.0).otherwise(scale_factor(t, m) * F.sqrt(F.greatest(variance, F.lit(0.0))))


def plan_capacity(edges: DataFrame, capacities: DataFrame) -> DataFrame:
    """Per distinct ``capacity`` of 3 or more the exact count and the standard error of its estimate.

    ``edges`` is a simple graph. Its triangles are listed once for all capacities.
    """
    m, t, exact = F.col("capacity"), F.col("edges"), F.col("triangles").cast("double")
    asked = capacities.select(F.col("capacity").cast("bigint").alias("capacity")).where("capacity >= 3").distinct()
    error = estimate_spread(m, t, exact, F.col("overlaps").cast("double"))
    planned = asked.crossJoin(F.broadcast(triangle_overlap(edges))).withColumn("standard_error", error)  # one row
    relative = F.when(F.col("triangles") > 0, F.col("standard_error") / F.col("triangles"))
    return planned.select("capacity", t.alias("total_edges"), F.col("triangles").alias("exact"), "standard_error", relative.alias("relative_error"))
