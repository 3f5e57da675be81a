"""Edge-list lines: positions, parsing, quarantine, batching and text output.

A folder of edge-list files is one ordered edge list: files in byte order of
their names, lines in order inside a file. Positions are computed without a
window over all lines: per-file line counts (one row per file) give each
file's offset, and each line's rank is numbered inside its own file, which
is a bounded chunk.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.functions.parsing import TOKENS, strict_line_fields, token_fields, with_line_tokens
from trigon.streaming.sources import number_lines

BATCH_LINES = 40_000
TASK_LINES = 1_000_000  # lines whose pairs one task keeps in memory to find repeats


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``src``, ``dst`` (null when invalid) and the invalid ``reason``."""
    f = token_fields(F.col(TOKENS))
    return with_line_tokens(lines).select(
        *lines.columns,
        F.when(f["reason"].isNull(), f["src"]).alias("src"),
        F.when(f["reason"].isNull(), f["dst"]).alias("dst"),
        f["reason"].alias("reason"),
    )


def valid_edges(lines: DataFrame) -> DataFrame:
    """src and dst of every valid line, as written."""
    return parsed_lines(lines.select("value")).where(F.col("reason").isNull()).select("src", "dst")


def line_positions(lines: DataFrame) -> DataFrame:
    """Every line with ``seq``, its position in (file_name, line_no) order from 0."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    files = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_name", F.coalesce(F.sum("_n").over(files), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("file_name").orderBy("line_no")
    return lines.join(offsets, "file_name").withColumn(
        "seq", (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint")
    ).drop("_offset")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as edges in file and line order: file_name, line_no, seq, src, dst."""
    pos = line_positions(lines.select("file_name", "line_no", "value"))
    return parsed_lines(pos).where(F.col("reason").isNull()).select("file_name", "line_no", "seq", "src", "dst")


class UnparseableLine(ValueError):
    """The first line, by file name and line number, that is not an edge."""

    def __init__(self, file_name: str, line_no: int, value: str):
        super().__init__(f"{file_name}:{line_no}: not an edge: {value!r}")
        self.file_name, self.line_no, self.value = file_name, line_no, value


def load_edges_strict(lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes the edges of ``lines`` to ``out_dir`` and returns that table, if every line parses.

    Otherwise nothing is written and :class:`UnparseableLine` is raised.
    """
    fields = strict_line_fields(F.col("value"))
    parsed = lines.select("file_name", "line_no", "value", *(c.alias(name) for name, c in fields.items()))
    bad = parsed.where(F.col("src").isNull()).orderBy("file_name", "line_no").select("file_name", "line_no", "value").first()
    if bad:
        raise UnparseableLine(*bad)
    parsed.select("file_name", "line_no", "src", "dst").write.parquet(out_dir)
    return lines.sparkSession.read.parquet(out_dir)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with the first reason that applies."""
    return parsed_lines(lines.select("file_name", "line_no", "value")).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "value", "reason"
    )


def split_valid_and_invalid(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Writes invalid lines to the new table ``quarantine_dir`` and returns the valid ones as edges."""
    quarantine_lines(lines).write.parquet(quarantine_dir)
    return parsed_lines(lines.select("file_name", "line_no", "value")).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "src", "dst"
    )


def file_quality(lines: DataFrame, task_lines: int = TASK_LINES) -> DataFrame:
    """Per file: lines, valid and invalid lines, self-loops, lines repeating an earlier pair of the file.

    Few pairs come twice, so they are not grouped where they are read, in
    pieces as large as the files allow, but in parts of about ``task_lines``.
    """
    p = parsed_lines(lines.select("file_name", "file_time", "value"))
    per_file = p.groupBy("file_name").agg(
        F.min("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNull() & (F.col("src") == F.col("dst")), 1)).alias("self_loops"),
    )
    key = ["file_name", "a", "b"]
    pairs = (
        p.where(F.col("reason").isNull() & (F.col("src") != F.col("dst")))
        .select("file_name", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .repartition(lines.count() // task_lines + 1, *key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("_n") - 1).alias("repeated_edges"))
    )
    return per_file.join(pairs, "file_name", "left").select(
        "file_name",
        "file_time",
        "lines",
        "valid_lines",
        (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"),
        "self_loops",
        F.coalesce("repeated_edges", F.lit(0)).cast("bigint").alias("repeated_edges"),
    )


def assign_batches(lines: DataFrame, batch_lines: int = BATCH_LINES) -> DataFrame:
    """Every line with its position and ``batch_id = seq div batch_lines``."""
    pos = line_positions(lines.select("file_name", "line_no"))
    return pos.select("file_name", "line_no", "seq", F.floor(F.col("seq") / batch_lines).cast("bigint").alias("batch_id"))


def write_batches(lines: DataFrame, out_dir: str, batch_lines: int = BATCH_LINES) -> DataFrame:
    """Writes each batch of lines as UTF-8 text in input order under ``batch_id=<n>/``.

    Earlier output in ``out_dir`` is replaced. Returns the manifest: batch_id,
    n_lines. One task writes one batch, which holds at most ``batch_lines``.
    """
    pos = line_positions(lines.select("file_name", "line_no", "value"))
    batched = pos.select(F.floor(F.col("seq") / batch_lines).cast("bigint").alias("batch_id"), "seq", "value")
    (
        batched.repartition("batch_id")
        .sortWithinPartitions("batch_id", "seq")
        .select("batch_id", "value")
        .write.mode("overwrite")
        .partitionBy("batch_id")
        .text(out_dir)
    )
    return batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))


def file_batches(lines: DataFrame) -> DataFrame:
    """One row per file with ``batch_id``, its position in (file_time, file_name) order."""
    files = lines.groupBy("file_name").agg(F.min("file_time").alias("file_time"))
    w = Window.orderBy("file_time", "file_name")
    return files.select("file_name", (F.row_number().over(w) - 1).cast("bigint").alias("batch_id"))


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files under ``folder``: file_name (relative to it), line_no from 1, value, file_time.

    The result has the columns of the ``edge_lines`` table, so every job over
    lines takes it.
    """
    base = re.escape(folder.rstrip("/").split("/")[-1])
    # Paths come percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        "value",
        F.regexp_extract(path, f"/{base}/(.*)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    return number_lines(lines).select("file_name", "line_no", "value", "file_time")
