"""Estimates for a table of sampler settings, all in one plan, and their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import graph as G
from trigon.operators.accuracy import plan_capacity
from trigon.operators.estimate import estimate_history, estimate_settings, for_each
from trigon.operators.settings import invalid_settings, resolved_settings
from trigon.sources.tables import edge_events, sample_settings


def invalid_sample_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings that cannot run, with the first reason that applies."""
    return invalid_settings(sample_settings(spark, data_dir))


def estimate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One estimate per usable priority setting."""
    edges = G.canonical_edges(edge_events(spark, data_dir).select("src", "dst"))
    return estimate_settings(edges, resolved_settings(sample_settings(spark, data_dir)))


def _exact(spark, data_dir) -> DataFrame:
    edges = G.canonical_edges(edge_events(spark, data_dir).select("src", "dst"))
    return G.triangle_count(edges).select(F.col("triangles").alias("exact"))


def _relative(col: str) -> F.Column:
    return F.when(F.col("exact") != 0, (F.col(col) - F.col("exact")) / F.col("exact").cast("double"))


def estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each setting's estimate beside the exact count, with the relative error."""
    sweep = estimate_sweep(spark, data_dir).select("setting_id", "estimate")
    exact = _exact(spark, data_dir)
    return _attach_exact(sweep, exact).select(
        "setting_id", "estimate", "exact", _relative("estimate").alias("relative_error")
    )


def _attach_exact(runs: DataFrame, exact: DataFrame) -> DataFrame:
    """Adds the exact count to every run as a scalar subquery."""
    return runs.select("*", exact.select("exact").scalar().alias("exact"))


def seed_mean_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capacity: mean estimate over the seeds of 'result' settings against the exact count."""
    sweep = estimate_sweep(spark, data_dir).where(F.col("rounding") == "result")
    means = sweep.groupBy("capacity").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(F.col("estimate").cast("double")).alias("mean_estimate")
    )
    return _attach_exact(means, _exact(spark, data_dir)).select(
        "capacity", "runs", "mean_estimate", "exact", _relative("mean_estimate").alias("mean_relative_error")
    )


def plan_sample_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capacity how far its triangle estimate typically misses the exact count, to choose one before a stream runs."""
    edges = G.canonical_edges(edge_events(spark, data_dir).select("src", "dst"))
    return plan_capacity(edges, sample_settings(spark, data_dir))


def estimate_history_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable priority setting and batch with new edges, the running report."""
    edges = G.first_batch_edges(edge_events(spark, data_dir).select("src", "dst", "batch_id"))
    settings = resolved_settings(sample_settings(spark, data_dir))
    report = estimate_history(
        for_each(edges, settings), F.col("capacity"), F.col("seed"), F.col("rounding"), by=settings.columns
    )
    return report.select("setting_id", "batch_id", "total_edges", "sample_edges", "sample_triangles", "xi", "estimate")
