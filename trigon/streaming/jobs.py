"""Streaming jobs over edge-list files, edge events and change logs.

Each ``start_*`` function wires a streaming DataFrame to a ``foreachBatch``
step that writes through :class:`~trigon.streaming.store.EpochStore`, and
returns the running ``StreamingQuery``. ``trigger`` is passed to
``DataStreamWriter.trigger`` (``{"availableNow": True}`` drains what is
there; ``{"processingTime": "4 seconds"}`` keeps watching).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigon.config import materialize
from trigon.functions.estimators import scale_factor, scaled_estimate
from trigon.functions.hashing import HASH_SPACE, priority_hash
from trigon.functions.parsing import TOKENS, token_fields, with_line_tokens
from trigon.operators import changes as C
from trigon.operators import graph as G
from trigon.operators.estimate import change_report, phase
from trigon.operators.sample_changes import SampleChange, closed_triangles, sample_change
from trigon.operators.sampling import SLACK_SIGMAS, check_capacity
from trigon.streaming.sources import number_lines
from trigon.streaming.store import EpochStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Each batch stores only what it changed, and no running number of keys, which takes a lookup for every write.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
REPORT_SCHEMA = (
    "batch_id bigint, batch_edges bigint, total_edges bigint, sample_edges bigint, sample_triangles bigint, "
    "xi double, estimate bigint, phase string"
)
EDGE_SCHEMA = "src bigint, dst bigint"
SAMPLE_SCHEMA = "src bigint, dst bigint, h bigint"
CHANGE_SCHEMA = "batch_id bigint, admitted bigint, evicted bigint, gained bigint, lost bigint, sample_triangles bigint"


def _start(df: DataFrame, step, checkpoint: str, trigger: dict | None, name: str | None = None, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(step).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def use_rocksdb_state(spark) -> None:
    """Keeps large de-duplication state on disk (RocksDB) unless a provider is already chosen."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None) or "HDFSBacked" in spark.conf.get(STATE_PROVIDER_KEY, ""):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB)
    for key, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def valid_line_edges(lines: DataFrame, *keep: str) -> DataFrame:
    """Parsed src and dst of valid lines, with the columns ``keep``; invalid lines are dropped."""
    f = token_fields(F.col(TOKENS))
    return with_line_tokens(lines.select("value", *keep)).select(
        f["src"].alias("src"), f["dst"].alias("dst"), *keep, f["reason"].alias("_reason")
    ).where(F.col("_reason").isNull()).drop("_reason")


# --- the sampled triangle estimator ------------------------------------------------------------


def sample_step(prev_sample: DataFrame, new_edges: DataFrame, total: int, capacity: int, seed,
                sigmas: float = SLACK_SIGMAS) -> DataFrame:
    """The M smallest priorities of (previous sample ∪ new edges), given the new total t.

    New edges are first cut by the guard of t; if the kept rows cannot fill
    the sample, the whole batch is ranked instead, so the step is exact.
    """
    m = check_capacity(capacity)
    new = new_edges.select("src", "dst", priority_hash(seed, F.col("src"), F.col("dst")).alias("h"))
    g = HASH_SPACE
    if total > m:
        g = min(HASH_SPACE, math.ceil(float(HASH_SPACE) * (m + sigmas * math.sqrt(m) + 2 * sigmas) / total))
    pool = prev_sample.select("src", "dst", "h").unionByName(new.where(F.col("h") < F.lit(g)))
    if g < HASH_SPACE and pool.where(F.col("h") < F.lit(g)).count() < min(total, m):
        pool = prev_sample.select("src", "dst", "h").unionByName(new)
    # At most M + (M + slack) rows reach this window.
    w = Window.orderBy("h", "src", "dst")
    return pool.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= m).drop("_rank")


class SampleReports:
    """The reports of an estimator stream, one per batch with new edges, and the counters they carry on."""

    def __init__(self, spark: SparkSession, state_dir: str, capacity: int, rounding: str):
        self.store = EpochStore(spark, f"{state_dir}/report")
        self.capacity, self.rounding = capacity, rounding
        self._before: tuple[int, Row] | None = None  # the epoch asked for last, with its answer

    def before(self, epoch: int) -> Row:
        """The last report before ``epoch``; at first, one of an empty sample."""
        if self._before is None or self._before[0] != epoch:
            last = self.store.read_latest_before(epoch, "total_edges bigint, sample_edges bigint, sample_triangles bigint").first()
            self._before = epoch, last or Row(total_edges=0, sample_edges=0, sample_triangles=0)
        return self._before[1]

    def write(self, epoch: int, new_edges: int, change: SampleChange, phase_name: str | None = None) -> None:
        """Adds ``change`` to the last report's triangles and writes the report of ``epoch``."""
        last, m = self.before(epoch), self.capacity
        total, triangles = last.total_edges + new_edges, last.sample_triangles + change.gained - change.lost
        counts = "batch_id bigint, batch_edges bigint, total_edges bigint, sample_edges bigint, sample_triangles bigint"
        changes = "admitted bigint, evicted bigint, gained bigint, lost bigint"
        row = self.store.spark.createDataFrame(
            [(epoch, new_edges, total, min(total, m), triangles, *change)], f"{counts}, {changes}"
        )
        xi = scale_factor(F.lit(total), F.lit(m))
        name = F.lit(phase_name) if phase_name else phase(F.lit(total), F.lit(last.total_edges), m)
        estimate = scaled_estimate(xi, F.col("sample_triangles"), self.rounding)
        self.store.write(row.select("*", xi.alias("xi"), estimate.alias("estimate"), name.alias("phase")), epoch)


def start_triangle_estimator(lines: DataFrame, state_dir: str, capacity: int = 400_000, seed=42,
                             rounding: str = "result", assume_distinct: bool = False,
                             trigger: dict | None = None) -> StreamingQuery:
    """Streams edge-list lines into a fixed-size priority sample and a report row per batch.

    Lines are parsed, reduced to undirected simple edges and de-duplicated
    against every edge seen before (state kept in RocksDB); batches with no
    new edge write nothing. After each batch the sample snapshot and the
    report row (t, sample size, sampled triangles, xi, estimate, phase) are
    written under the batch's epoch. Triangles are not counted anew: those with
    an admitted edge are added to the last report's, those with an evicted one
    taken away.
    """
    m = check_capacity(capacity)
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    edges = valid_line_edges(lines)
    edges = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    if not assume_distinct:
        edges = edges.dropDuplicates(["src", "dst"])
    samples = EpochStore(spark, f"{state_dir}/sample")
    reports = SampleReports(spark, state_dir, m, rounding)

    def step(batch: DataFrame, epoch: int) -> None:
        new = materialize(batch.select("src", "dst").distinct())
        n = new.count()
        if n == 0:
            return
        before = samples.read_latest_before(epoch, SAMPLE_SCHEMA)
        samples.write_snapshot(sample_step(before, new, reports.before(epoch).total_edges + n, m, seed), epoch)
        reports.write(epoch, n, sample_change(before, samples.read(epoch, EDGE_SCHEMA)))

    return _start(edges, step, f"{state_dir}/checkpoint", trigger)


def estimator_reports(spark, state_dir: str) -> DataFrame:
    """All report rows written by an estimator stream."""
    names = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    return EpochStore(spark, f"{state_dir}/report").read_all(REPORT_SCHEMA).select(*names)


def sample_changes(spark, state_dir: str) -> DataFrame:
    """Per batch with new edges, the edges and triangles that an estimator's sample gained and lost."""
    names = [field.split()[0] for field in CHANGE_SCHEMA.split(", ")]
    return EpochStore(spark, f"{state_dir}/report").read_all(CHANGE_SCHEMA).select(*names)


def final_report(spark, state_dir: str) -> DataFrame:
    """The report after the last batch with new edges (one row, or none before the first)."""
    reps = estimator_reports(spark, state_dir)
    return reps.orderBy(F.desc("batch_id")).limit(1).select(
        "total_edges", "sample_edges", "sample_triangles", "xi", "estimate"
    )


# --- ingestion ----------------------------------------------------------------------------------


def start_edge_ingest(lines: DataFrame, table_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends the parsed valid lines of new files, with file and line, to an edge table.

    Each micro-batch overwrites its own epoch folder, so a replay neither
    loses nor doubles rows; the file source's checkpoint makes every file
    count once across restarts.
    """
    spark = lines.sparkSession
    table = EpochStore(spark, f"{table_dir}/table")

    def step(batch: DataFrame, epoch: int) -> None:
        numbered = with_line_tokens(number_lines(batch))
        f = token_fields(F.col(TOKENS))
        parsed = numbered.select("file_name", "line_no", f["src"].alias("src"), f["dst"].alias("dst"),
                                 f["reason"].alias("_r")).where(F.col("_r").isNull()).drop("_r")
        table.write(parsed, epoch)

    return _start(lines, step, f"{table_dir}/checkpoint", trigger)


def ingested_edges(spark, table_dir: str) -> DataFrame:
    return EpochStore(spark, f"{table_dir}/table").read_all(
        "file_name string, line_no bigint, src bigint, dst bigint"
    )


def start_distinct_edges(events: DataFrame, table_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each undirected edge once, with the first batch_id it arrived in."""
    spark = events.sparkSession
    table = EpochStore(spark, f"{table_dir}/table")
    schema = "src bigint, dst bigint, batch_id bigint"

    def step(batch: DataFrame, epoch: int) -> None:
        new = G.first_batch_edges(batch.select("src", "dst", "batch_id"))
        seen = table.read_all(schema, before=epoch)
        table.write(new.join(seen, ["src", "dst"], "left_anti"), epoch)

    return _start(events, step, f"{table_dir}/checkpoint", trigger)


def distinct_edges_table(spark, table_dir: str) -> DataFrame:
    return EpochStore(spark, f"{table_dir}/table").read_all("src bigint, dst bigint, batch_id bigint")


# --- exact running counts -----------------------------------------------------------------------


EXACT_SCHEMA = "batch_id bigint, total_edges bigint, triangles bigint"


def start_exact_triangles(events: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the distinct edge set and reports total edges and exact triangles after every batch.

    A batch writes only its new edges. The triangles that they close are added
    to the last total, so only edges next to a new one are looked at again.
    """
    spark = events.sparkSession
    graph = EpochStore(spark, f"{state_dir}/graph")
    reports = EpochStore(spark, f"{state_dir}/report")

    def step(batch: DataFrame, epoch: int) -> None:
        old = graph.read_all(EDGE_SCHEMA, before=epoch)
        graph.write(G.canonical_edges(batch.select("src", "dst")).join(old, ["src", "dst"], "left_anti"), epoch)
        new = graph.read(epoch)
        last = reports.read_latest_before(epoch, EXACT_SCHEMA).select("total_edges", "triangles")
        added = G.combine_rows(
            new.agg(F.count(F.lit(1)).alias("total_edges")),
            closed_triangles(old, new).agg(F.sum("triangles").alias("triangles")),
        )
        total = last.unionByName(added).agg(F.sum("total_edges").alias("total_edges"), F.sum("triangles").alias("triangles"))
        reports.write(total.select(F.lit(epoch).cast("bigint").alias("batch_id"), "total_edges", "triangles"), epoch)

    return _start(events, step, f"{state_dir}/checkpoint", trigger)


def exact_reports(spark, state_dir: str) -> DataFrame:
    return EpochStore(spark, f"{state_dir}/report").read_all(EXACT_SCHEMA)


# --- change logs ----------------------------------------------------------------------------------

CHANGE_STATE = "src bigint, dst bigint, seq bigint, op string"


def _merge_changes(prev: DataFrame, batch: DataFrame) -> DataFrame:
    """Deciding change per pair after merging a batch of changes into the state (tombstones kept)."""
    latest = C.latest_changes(C.valid_changes(batch))
    return C.latest_changes(prev.select("seq", "src", "dst", "op").unionByName(latest.select("seq", "src", "dst", "op")))


def start_change_apply(changes: DataFrame, state_dir: str, count_triangles: bool = False,
                       trigger: dict | None = None) -> StreamingQuery:
    """Merges each batch of inserts and deletes into the edge state; optionally reports triangles.

    The state keeps the deciding (highest seq) change of every pair, deletes
    included, so a late lower-seq change or a replayed one cannot undo it.
    """
    spark = changes.sparkSession
    state = EpochStore(spark, f"{state_dir}/state")
    reports = EpochStore(spark, f"{state_dir}/report")

    def step(batch: DataFrame, epoch: int) -> None:
        merged = _merge_changes(state.read_latest_before(epoch, CHANGE_STATE), batch)
        state.write_snapshot(merged.select("src", "dst", "seq", "op"), epoch)
        if count_triangles:
            present = C.present_edges(state.read(epoch))
            reports.write(
                G.triangle_count(present).select(F.lit(epoch).cast("bigint").alias("batch_id"), "edges", "triangles"),
                epoch,
            )

    return _start(changes, step, f"{state_dir}/checkpoint", trigger)


def current_edges(spark, state_dir: str) -> DataFrame:
    store = EpochStore(spark, f"{state_dir}/state")
    last = store.latest()
    if last is None:
        return spark.createDataFrame([], EDGE_SCHEMA)
    return C.present_edges(store.read(last))


def change_reports(spark, state_dir: str) -> DataFrame:
    return EpochStore(spark, f"{state_dir}/report").read_all("batch_id bigint, edges bigint, triangles bigint")


# --- event upserts ------------------------------------------------------------------------------

PARTIAL_SCHEMA = (
    "event_id bigint, input_file string, latest struct<ingest_time:timestamp, src:bigint, dst:bigint, "
    "event_time:timestamp>, first_ingest_time timestamp, deliveries bigint"
)


def event_partials(events: DataFrame) -> DataFrame:
    """Per event and input file: its latest row, first ingest time and number of rows."""
    latest = F.struct("ingest_time", "src", "dst", "event_time")
    return events.groupBy("event_id", "input_file").agg(
        F.max(latest).alias("latest"),
        F.min("ingest_time").alias("first_ingest_time"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def events_table(partials: DataFrame) -> DataFrame:
    """One row per event: fields of its latest row (ties by src, dst, event_time), first ingest, deliveries."""
    return partials.groupBy("event_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_ingest_time").alias("first_ingest_time"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    ).select("event_id", "latest.src", "latest.dst", "latest.event_time", "first_ingest_time", "deliveries")


def start_event_upsert(events: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Merges each micro-batch of events into partials per event and input file.

    ``events`` is a stream over files. Partials of the files present in a
    micro-batch replace the stored ones, so applying a file again changes
    nothing, while an ingestion batch may span files and micro-batches.
    """
    spark = events.sparkSession
    state = EpochStore(spark, f"{state_dir}/state")

    def step(batch: DataFrame, epoch: int) -> None:
        new = event_partials(batch)
        prev = state.read_latest_before(epoch, PARTIAL_SCHEMA)
        kept = prev.join(new.select("input_file").distinct(), "input_file", "left_anti")
        state.write_snapshot(kept.unionByName(new), epoch)

    events = events.select("*", F.col("_metadata.file_path").alias("input_file"))
    return _start(events, step, f"{state_dir}/checkpoint", trigger)


def upserted_events(spark, state_dir: str) -> DataFrame:
    store = EpochStore(spark, f"{state_dir}/state")
    last = store.latest()
    partials = spark.createDataFrame([], PARTIAL_SCHEMA) if last is None else store.read(last)
    return events_table(partials)


# --- event-time windows -------------------------------------------------------------------------


def start_window_triangles(events: DataFrame, out_dir: str, duration: str = "6 hours",
                           delay: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Per event-time window, triangles of the edges that arrived before the window closed.

    Distinct edges per window are kept in streaming state until the
    watermark passes the window's end; rows arriving later are dropped. A
    closed window's complete edge set reaches ``foreachBatch`` in one piece
    and its triangles are counted there.
    """
    spark = events.sparkSession
    use_rocksdb_state(spark)
    out = EpochStore(spark, f"{out_dir}/table")
    edges = (
        events.where(F.col("event_time").isNotNull() & G.usable_rows(events))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", duration).alias("w"),
                 F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .count()
    )

    def step(batch: DataFrame, epoch: int) -> None:
        # Each use of the batch would go through the streaming state again.
        keyed = materialize(batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "src", "dst"))
        key = ["window_start", "window_end"]
        n = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("edges"))
        tri = G.triangle_counts_by(keyed, key)
        out.write(n.join(tri, key, "left").select(*key, "edges", F.coalesce("triangles", F.lit(0)).alias("triangles")),
                  epoch)

    return (
        edges.writeStream.outputMode("append")
        .foreachBatch(step)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def window_triangles(spark, out_dir: str) -> DataFrame:
    return EpochStore(spark, f"{out_dir}/table").read_all(
        "window_start timestamp, window_end timestamp, edges bigint, triangles bigint"
    )


# --- the fill / top-up / replace sampler as a stream ------------------------------------------


def start_bernoulli_estimator(lines: DataFrame, state_dir: str, capacity: int = 400_000, seed=42,
                              rounding: str = "factor", assume_distinct: bool = False,
                              trigger: dict | None = None) -> StreamingQuery:
    """The fill/top-up/replace estimator: each micro-batch of new edges goes through fill, top-up or replace.

    Reports round the scale factor before multiplying unless
    ``rounding='result'``. The sample snapshot and the report row of each
    batch are written under its epoch, so a replay reads the previous
    sample and produces the same result.

    Lines with a ``batch_id`` belong to that batch, and the stream may bring
    many whole batches at a time, in order: each has its own report all the
    same, and all of them are followed together. Otherwise what comes at a time
    is a batch.
    """
    from trigon.operators.bernoulli import bernoulli_history, bernoulli_step

    m = check_capacity(capacity)
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    samples = EpochStore(spark, f"{state_dir}/sample")
    reports = SampleReports(spark, state_dir, m, rounding)

    def many_batches(batch: DataFrame, epoch: int) -> None:
        last = reports.store.read_latest_before(epoch, REPORT_SCHEMA).agg(F.max("batch_id").alias("batch_id"), F.max("total_edges").alias("seen")).first()
        # An edge that comes again still has the batch in which it came first.
        new = batch if last.seen is None else batch.where(F.col("batch_id") > last.batch_id)
        new = materialize(new.select("src", "dst", "batch_id"))
        if new.isEmpty():
            return
        run = bernoulli_history(new, m, seed, rounding, samples.read_latest_before(epoch, EDGE_SCHEMA), last.seen or 0)
        samples.write_snapshot(run.sample, epoch)
        reports.store.write(change_report(run.history, rounding).where("batch_id >= 0"), epoch)

    if "batch_id" in lines.columns:
        edges = G.undirected(valid_line_edges(lines, "batch_id"), keep=["batch_id"])
        if assume_distinct:
            return _start(edges, many_batches, f"{state_dir}/checkpoint", trigger)
        first = edges.groupBy("src", "dst").agg(F.min("batch_id").alias("batch_id"))
        return _start(first, many_batches, f"{state_dir}/checkpoint", trigger, mode="update")

    edges = valid_line_edges(lines)
    edges = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    if not assume_distinct:
        edges = edges.dropDuplicates(["src", "dst"])

    def step(batch: DataFrame, epoch: int) -> None:
        new = materialize(batch.select("src", "dst").distinct())
        n = new.count()
        if n == 0:
            return
        last = reports.before(epoch)
        before = samples.read_latest_before(epoch, EDGE_SCHEMA)
        sample, _, _, phase_name = bernoulli_step(before, new, last.sample_edges, last.total_edges, m, seed, epoch)
        samples.write_snapshot(sample, epoch)
        reports.write(epoch, n, sample_change(before, samples.read(epoch, EDGE_SCHEMA)), phase_name)

    return _start(edges, step, f"{state_dir}/checkpoint", trigger)
