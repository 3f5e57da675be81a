"""Plays an edge list back as a stream of text files through a fixed-size sample of its rows.

The sample counts rows, not distinct edges: a line that comes twice takes two
places. It is kept as pairs with the number of their rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigon.config import materialize
from trigon.functions.estimators import scale_factor, scaled_estimate
from trigon.functions.hashing import priority_hash
from trigon.operators import graph as G
from trigon.operators.sampling import check_capacity, prefix_sizes, sample_history, with_priority
from trigon.sources.lines import BATCH_LINES, parsed_lines, write_batches
from trigon.streaming.jobs import _start
from trigon.streaming.sources import line_file_stream
from trigon.streaming.store import EpochStore

ROW_SAMPLE = "src bigint, dst bigint, h bigint, n bigint"
REPORT = "batch_id bigint, batch_edges bigint, total_edges bigint, sample_edges bigint, sample_triangles bigint, xi double, estimate bigint"
REPORT_COLUMNS = [field.split()[0] for field in REPORT.split(", ")]
NEVER = (1 << 63) - 1


def date_files(spark: SparkSession, folder: str, batches: list[int]) -> None:
    """Dates the files under ``batch_id=<n>/`` in the order of ``batches``, as a file stream takes the oldest file first.

    The file system must let modification times be set, as HDFS and mounted
    folders do.
    """
    jvm, start = spark._jvm, int(time.time() * 1000) - 10 * len(batches)
    for place, batch in enumerate(sorted(batches)):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id={batch}")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        for file in files.listStatus(path):
            files.setTimes(file.getPath(), start + 10 * place, -1)


def row_sample_step(before: DataFrame, new: DataFrame, total: int, capacity: int, seed=42) -> DataFrame:
    """The ``capacity`` rows with the smallest ``(h, src, dst)`` of a sample and new rows (src, dst), ``total`` so far.

    Once the sample is full, only new rows below its highest priority can
    enter, so no more than twice the larger of sample and batch is put in order.
    """
    counted = new.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.select("src", "dst", priority_hash(seed, F.col("src"), F.col("dst")).alias("h"), "n")
    size, highest = before.agg(F.sum("n"), F.max("h")).first()
    if size == capacity:
        counted = counted.where(F.col("h") <= highest)
    pool = before.unionByName(counted).groupBy("src", "dst", "h").agg(F.sum("n").alias("n"))
    if total <= capacity:
        return pool
    earlier = Window.orderBy("h", "src", "dst").rowsBetween(Window.unboundedPreceding, -1)
    room = F.lit(capacity) - F.coalesce(F.sum("n").over(earlier), F.lit(0))
    return pool.withColumn("n", F.least("n", room)).where(F.col("n") > 0)


def sampled_spans(before: DataFrame, new: DataFrame, capacity: int, seed=42) -> tuple[DataFrame, DataFrame]:
    """Follows a sample of rows over the batches of ``new`` (src, dst, batch_id, from 0 on): what stays, and edges with ``spans``.

    The first result holds the new rows that are left after the last batch.
    The second has each edge that is ever sampled, with the batches in which it
    is. Both directions of an edge have priorities of their own, so it can go
    and come back.
    """
    size, highest = before.agg(F.sum("n"), F.max("h")).first()
    rows = with_priority(new, seed)
    if size == capacity:
        rows = rows.where(F.col("h") <= highest)
    old = before.select("src", "dst", F.lit(-1).cast("bigint").alias("batch_id"), "h", F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("copy"))
    history = sample_history(old.drop("copy").unionByName(rows), capacity)
    ids = history.sizes.select("batch_idx", "batch_id")
    starts = ids.select(F.col("batch_idx").alias("entry_idx"), F.col("batch_id").alias("start"))
    ends = ids.select((F.col("batch_idx") - 1).alias("exit_idx"), F.col("batch_id").alias("end"))
    members = materialize(history.members.join(F.broadcast(starts), "entry_idx").join(F.broadcast(ends), "exit_idx", "left"))
    stay = members.where("exit_idx = last_idx and start >= 0").select("src", "dst")

    end = F.coalesce(F.max("end"), F.lit(NEVER))  # all rows of a pair leave together
    pairs = members.where("src != dst").groupBy("src", "dst").agg(F.min("start").alias("start"), end.alias("end"))
    both = G.undirected(pairs, keep=["start", "end"]).groupBy("src", "dst")
    edges = both.agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    first, second = F.get("spans", F.lit(0)), F.get("spans", F.lit(1))
    joined = F.array(F.struct(first["start"].alias("start"), F.greatest(first["end"], second["end"]).alias("end")))
    return stay, edges.withColumn("spans", F.when(second["start"] <= first["end"], joined).otherwise(F.col("spans")))


def start_row_estimator(
    lines: DataFrame, state_dir: str, capacity: int = 400_000, seed=42, trigger: dict | None = None
) -> StreamingQuery:
    """Streams edge-list lines into a sample of valid rows and reports a triangle estimate per batch.

    Repeats and self-loops count as rows; triangles are those of the simple
    graph in the sample. Only the sample and the last report are carried on.
    Lines with a ``batch_id`` belong to that batch, and the stream may bring
    many whole batches at a time, in order: each has its own report all the
    same. Otherwise what comes at a time is a batch. Batches without a valid
    line report nothing. The scale factor is rounded before it multiplies the
    triangles.
    """
    m = check_capacity(capacity)
    spark = lines.sparkSession
    samples, reports = EpochStore(spark, f"{state_dir}/sample"), EpochStore(spark, f"{state_dir}/report")

    def step(batch: DataFrame, epoch: int) -> None:
        batch_id = F.col("batch_id") if "batch_id" in batch.columns else F.lit(epoch)
        parsed = parsed_lines(batch.select("value", batch_id.cast("bigint").alias("batch_id"))).where("reason is null")
        new = materialize(parsed.select("src", "dst", "batch_id"))
        sizes = materialize(prefix_sizes(new).select("batch_id", "batch_edges", "total_edges"))
        rows = sizes.agg(F.max("total_edges")).first()[0]
        if not rows:
            return
        earlier = reports.read_latest_before(epoch, REPORT).agg(F.coalesce(F.max("total_edges"), F.lit(0))).first()[0]
        before = samples.read_latest_before(epoch, ROW_SAMPLE)
        stay, edges = sampled_spans(before, new, m, seed)
        samples.write_snapshot(row_sample_step(before, stay, earlier + rows, m, seed), epoch)
        counts = G.running_counts(sizes.select("batch_id"), "batch_id", materialize(edges)).select("batch_id", F.col("triangles").alias("sample_triangles"))
        total = sizes.withColumn("total_edges", F.col("total_edges") + earlier).join(counts, "batch_id")
        xi = scale_factor("total_edges", F.lit(m))
        report = total.withColumn("sample_edges", F.least("total_edges", F.lit(m)).cast("bigint")).withColumn("xi", xi)
        reports.write(report.withColumn("estimate", scaled_estimate(xi, F.col("sample_triangles"), "factor")).select(*REPORT_COLUMNS), epoch)

    return _start(lines, step, f"{state_dir}/checkpoint", trigger)


def replay_edge_list(
    lines: DataFrame, work_dir: str, capacity: int = 400_000, seed=42, batch_lines: int = BATCH_LINES, files_per_trigger: int = 200
) -> DataFrame:
    """Cuts an edge list into files, streams them in order through the estimator, and returns its report after each file.

    ``lines`` has file_name, line_no and value, as :func:`~trigon.sources.lines.read_line_files` makes them of a folder.
    The stream takes up to ``files_per_trigger`` files at a time; the reports do not depend on it.
    """
    spark: SparkSession = lines.sparkSession
    files, state = f"{work_dir}/files", f"{work_dir}/state"
    manifest = write_batches(lines, files, batch_lines).collect()  # a row per file
    date_files(spark, files, [row.batch_id for row in manifest])
    batch_id = F.regexp_extract("file_name", "batch_id=([0-9]+)/", 1).cast("bigint")
    stream = line_file_stream(spark, files, files_per_trigger).withColumn("batch_id", batch_id)
    start_row_estimator(stream, state, capacity, seed).awaitTermination()
    return row_reports(spark, state)


def row_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """All reports of :func:`start_row_estimator`."""
    return EpochStore(spark, f"{state_dir}/report").read_all(REPORT).select(*REPORT_COLUMNS)
