"""Windowed triangle counts over ``edge_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigon.operators import windows as W
from trigon.sources.tables import edge_events


def tumbling_window_triangles(spark: SparkSession, data_dir: str, size: int = 4) -> DataFrame:
    """Triangles whose three edges arrive within one tumbling window of four batches."""
    return W.tumbling_batch_windows(edge_events(spark, data_dir).select("batch_id", "src", "dst"), size)


def sliding_window_triangles(spark: SparkSession, data_dir: str, size: int = 4) -> DataFrame:
    """Triangles per sliding window of four batches advancing one batch at a time."""
    return W.sliding_batch_windows(edge_events(spark, data_dir).select("batch_id", "src", "dst"), size, 1)


def event_time_window_triangles(spark: SparkSession, data_dir: str, duration: str = "6 hours") -> DataFrame:
    """Triangles per six-hour event-time window, late rows placed by event time."""
    return W.event_time_windows(edge_events(spark, data_dir).select("event_time", "src", "dst"), duration)
