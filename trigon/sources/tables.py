"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``data_dir``; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_events")


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_changes")


def sample_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_settings")
