"""Streams that are stopped, get new files, and repeat a batch whose end was not recorded."""

import datetime as dt
import os
import random

import pytest

from tests.brute import sample, triangles
from trigon.streaming import jobs as J

EVENTS = "src bigint, dst bigint, batch_id bigint"
CHANGES = "seq bigint, src bigint, dst bigint, op string, changed_at timestamp"


def made_edges(n, seed=5):
    rnd = random.Random(seed)
    return [[(rnd.randrange(14), rnd.randrange(14)) for _ in range(n)] for _ in range(4)]


def run_with_faults(start, state, files):
    """Three files, a stop, a fourth file, and the last batch once more."""
    for new in files[:3]:
        new()
    start().awaitTermination()
    files[3]()
    start().awaitTermination()
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    start().awaitTermination()


def line_files(folder, edges):
    folder.mkdir()

    def write(i):
        path = folder / f"{i}.txt"
        path.write_text("".join(f"{a} {b}\n" for a, b in edges[i]))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    return [lambda i=i: write(i) for i in range(len(edges))]


def table_files(spark, folder, schema, batches):
    return [lambda rows=rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder) for rows in batches]


def test_stream_state_stores_only_what_a_batch_changed_unless_told_otherwise(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    spark.conf.unset(key)
    J.use_rocksdb_state(spark)
    assert spark.conf.get(key) == "true"
    spark.conf.set(key, "false")
    J.use_rocksdb_state(spark)
    assert spark.conf.get(key) == "false"
    spark.conf.unset(key)
