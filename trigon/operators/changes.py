"""Insert/delete change logs of an undirected graph.

A change is valid when both endpoints are set and differ and its op, with
spaces trimmed, is '+' or '-'. For every unordered pair, its valid change
with the highest ``seq`` decides whether the edge is present, so arrival
order and client clocks do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigon.config import materialize
from trigon.operators import graph as G

OPS = ("+", "-")


def change_reason() -> Column:
    """The first reason a change cannot be applied, null when it can."""
    op = F.trim(F.col("op"))
    return (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_endpoint"))
        .when(F.col("op").isNull() | ~op.isin(*OPS), F.lit("bad_op"))
        .when(F.col("src") == F.col("dst"), F.lit("self_loop"))
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    return changes.select("seq", "src", "dst", "op", change_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_changes(changes: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Valid changes as (least, greatest) pairs with ``seq``, a trimmed ``op`` and the columns ``keep``."""
    return changes.where(change_reason().isNull()).select(
        "seq",
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        F.trim(F.col("op")).alias("op"),
        *keep,
    )


def latest_changes(valid: DataFrame) -> DataFrame:
    """The deciding change of every touched pair: src, dst, seq, op (tombstones kept).

    ``max_by`` aggregates partially on the map side, so an edge changed a
    million times is still one small row per task before the shuffle.
    """
    return valid.groupBy("src", "dst").agg(
        F.max("seq").alias("seq"), F.max_by("op", "seq").alias("op")
    )


def present_edges(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("op") == "+").select("src", "dst")


def apply_edge_changes(changes: DataFrame) -> DataFrame:
    """The current edge set: pairs whose deciding change is an insert."""
    return present_edges(latest_changes(valid_changes(changes)))


HOUR = 3600  # seconds
OPEN_END = 1 << 62


def presence_spans(changes: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``spans`` of each edge ever present: from which hour on it is there, and from which hour on no more.

    Hours count from 1970. The graph at the end of an hour follows from all
    changes up to then, so a late change with a higher ``seq`` counts from its
    own hour on, and one with a lower ``seq`` changes nothing. Changes are
    reduced to one per edge and hour before they are put in order.
    """
    hour = F.floor(F.unix_seconds("changed_at") / HOUR).alias("hour")
    usable = valid_changes(changes, keep=[hour])
    hourly = usable.groupBy("src", "dst", "hour").agg(F.max(F.struct("seq", "op")).alias("last"))
    in_order = Window.partitionBy("src", "dst").orderBy("hour")
    so_far = hourly.select("src", "dst", "hour", (F.max("last").over(in_order)["op"] == "+").alias("there"))
    before = F.coalesce(F.lag("there").over(in_order), F.lit(False))
    switches = so_far.withColumn("before", before).filter(F.col("there") != F.col("before"))
    ends = switches.withColumn("end", F.coalesce(F.lead("hour").over(in_order), F.lit(OPEN_END)))
    return ends.filter("there").groupBy("src", "dst").agg(F.collect_list(F.struct(F.col("hour").alias("start"), "end")).alias("spans"))


def hourly_graph(changes: DataFrame) -> DataFrame:
    """Per hour with a valid change: ``hour`` (its start), and ``edges`` and ``triangles`` of the graph at its end."""
    hours = valid_changes(changes, keep=[F.floor(F.unix_seconds("changed_at") / HOUR).alias("hour")]).select("hour").distinct()
    found = G.running_counts(hours, "hour", materialize(presence_spans(changes)))
    return found.withColumn("hour", F.timestamp_seconds(F.col("hour") * HOUR))
