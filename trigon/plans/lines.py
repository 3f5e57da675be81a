"""Jobs over ``edge_lines``, the raw lines of edge-list files dropped into a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.config import materialize, new_work_dir
from trigon.operators import graph as G
from trigon.operators.estimate import estimate_history, estimate_triangles
from trigon.sources import lines as L
from trigon.sources.tables import edge_lines

CAPACITY = 400_000
SEED = 42


def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as edges with their position in (file_name, line_no) order."""
    return L.parse_edge_lines(edge_lines(spark, data_dir))


def parse_edge_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: whether every line is an edge, how many were loaded, and the first line that stopped the load."""
    out = new_work_dir(spark, "parse_edge_lines_strict")
    try:
        row = (True, L.load_edges_strict(edge_lines(spark, data_dir), out).count(), None, None, None)
    except L.UnparseableLine as bad:
        row = (False, 0, bad.file_name, bad.line_no, bad.value)
    return spark.createDataFrame([row], "loaded boolean, edges bigint, file_name string, line_no bigint, value string")


def quarantine_edge_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes invalid lines with their reason to the table ``quarantine`` under ``out_dir`` and valid ones, as
    edges, to the table ``edges`` beside it; returns the quarantine."""
    out = out_dir or new_work_dir(spark, "quarantine_edge_lines")
    L.split_valid_and_invalid(edge_lines(spark, data_dir), f"{out}/quarantine").write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/quarantine")


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, valid and invalid lines, self-loops and repeated pairs."""
    return L.file_quality(edge_lines(spark, data_dir))


def assign_line_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line numbered in order and cut into batches of 40,000 lines."""
    return L.assign_batches(edge_lines(spark, data_dir))


def split_edge_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the lines as numbered text batches of 40,000 lines and returns the manifest."""
    out = out_dir or new_work_dir(spark, "split_edge_file")
    return L.write_batches(edge_lines(spark, data_dir), out)


def _edges(spark, data_dir) -> DataFrame:
    return G.canonical_edges(L.valid_edges(edge_lines(spark, data_dir)))


def lines_exact_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines, distinct edges, vertices and triangles of the parsed files, whose lines are parsed once."""
    valid = materialize(L.valid_edges(edge_lines(spark, data_dir)))
    edges = materialize(G.canonical_edges(valid))
    return G.combine_rows(
        valid.agg(F.count(F.lit(1)).alias("valid_lines")),
        edges.agg(F.count(F.lit(1)).alias("edges")),
        G.vertex_set(valid).agg(F.count(F.lit(1)).alias("vertices")),
        G.triangle_counts_by(edges),
    ).select("valid_lines", "edges", "vertices", "triangles")


def lines_triangle_estimate(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """The estimator over all files at once: parse, de-duplicate, sample, count, scale."""
    return estimate_triangles(_edges(spark, data_dir), capacity, seed)


def lines_estimate_history(spark: SparkSession, data_dir: str, capacity: int = CAPACITY, seed=SEED) -> DataFrame:
    """Table form of the file stream: one batch per file in (file_time, file_name) order."""
    lines = edge_lines(spark, data_dir)
    files = L.file_batches(lines)
    parsed = L.parsed_lines(lines.select("file_name", "value")).where(F.col("reason").isNull())
    edges = G.first_batch_edges(parsed.join(files, "file_name").select("src", "dst", "batch_id"))
    rep = estimate_history(edges, capacity, seed)
    return rep.join(files, "batch_id").select(
        "batch_id", "file_name", "batch_edges", "total_edges", "sample_edges", "sample_triangles", "xi", "estimate"
    )
