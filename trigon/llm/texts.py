"""Helpers shared by the text operators: Arrow batches of texts and bounded memos."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trigon.config import new_work_dir

ROWS_AT_ONCE = 256
SPANS = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int


class Memo(dict):
    """``memo[key]`` is ``function(key)``, remembered for short keys.

    Words repeat a lot in a corpus, so most look-ups are plain dict reads.
    At ``limit`` entries the memo starts afresh, which bounds its memory.
    """

    def __init__(self, function: Callable, limit: int = 300_000):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


@lru_cache
def _package_archive() -> str:
    package = Path(__file__).resolve().parents[1]
    return shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow``, where the tasks can import this package also if the cluster does not have it installed."""
    context: SparkContext = df.sparkSession.sparkContext
    context.addPyFile(_package_archive())
    return df.mapInArrow(function, schema)


def map_texts(
    df: DataFrame,
    keep: Sequence[str],
    text_col: str,
    outputs: str,
    function: Callable[[list], Sequence],
) -> DataFrame:
    """Columns ``keep`` of ``df`` plus the columns ``outputs`` (DDL) that ``function`` makes of the texts.

    ``function`` gets a list of texts (None for null) and returns one list or
    Arrow array per output column. Only the named columns leave the JVM, so
    other columns of ``df`` can have any name.
    """
    source = df.select(*keep, text_col)
    schema = StructType(source.schema.fields[:-1] + StructType.fromDDL(outputs).fields)
    arrow = to_arrow_schema(schema)
    kept = len(keep)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = function(part.column(kept).to_pylist())
                columns = [
                    c if isinstance(c, pa.Array) else pa.array(c, field.type)
                    for c, field in zip([*part.columns[:kept], *made], arrow)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return map_batches(source, run, schema)


def read_bytes(path: str) -> bytes:
    """A vocabulary file, read once on the driver and sent to the tasks that need it."""
    with open(path, "rb") as f:
        return f.read()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the shared checkpoint folder and read back.

    Later plans read it several times without making it anew, also after lost
    executors, and Spark knows its size when it chooses between joins.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
