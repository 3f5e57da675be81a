"""Removes lines that many documents share, such as licences and navigation bars.

Only DataFrame functions are used. Lines are compared by two hashes of their
normal form. Texts that lose lines move once, to meet the positions to drop;
the others stay where they are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.llm.texts import let, stored

BLANKS = " \t\n\x0b\f\r"
FIELD_BITS = 26  # 2^26 bits, a million words of 64, tell which texts may lose lines


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, min_chars: int) -> Column:
    """Per line a 96-bit hash of its normal form (stripped, A-Z lowered), null for short lines."""

    def key(line: Column) -> Column:
        lowered = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
        hashes = let(lowered, lambda x: F.struct(F.xxhash64(x).alias("a"), F.hash(x).alias("b")))
        return F.when(F.length(line) >= min_chars, hashes)

    return F.transform(F.transform(_lines(text), lambda line: F.btrim(line, F.lit(BLANKS))), key)


def _split_by_key(rows: DataFrame, keys: DataFrame, bits: int = FIELD_BITS) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``row`` may be in ``keys``, and those whose ``row`` is not.

    A bit field of fixed size has a bit set for each key, so it can go to every
    task. The more keys there are, the more other rows are in the first part.
    """
    hashed = F.xxhash64("row")
    slot = F.shiftrightunsigned(hashed, 70 - bits)
    bit = F.expr("shiftleft(1L, cast(xxhash64(row) & 63 as int))")
    field = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    met = rows.join(F.broadcast(field), slot == field["slot"], "left")
    hit = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return met.filter(hit).select(rows.columns), met.filter(~hit).select(rows.columns)


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
) -> DataFrame:
    """``docs`` with the columns ``n_lines``, ``n_dropped`` and ``kept_text`` added.

    A line of at least ``min_chars`` characters that ``min_docs`` or more
    documents hold stays only in the document with the largest id. A null text
    counts as one empty line. Rows without an id count as one document, below
    all others; rows that repeat an id and text are one document and lose the
    same lines. If ``docs`` has columns named like the added ones, they are
    replaced.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keys = _keys(F.col(text_col), min_chars)
    held = docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))
    shared = held.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
    shared = stored(shared.filter(F.col("n") >= min_docs).select("key", "keeper"), "shared-lines")
    places = docs.select(row.alias("row"), F.posexplode(keys).alias("at", "key")).filter(F.col("key").isNotNull())
    drops = places.join(shared, "key").filter(~F.col("row.id").eqNullSafe(F.col("keeper")))
    drops = stored(drops.groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("at")), "dropped-lines")

    def kept(lines: Column, at: Column) -> Column:
        """The lines between the dropped ones."""
        ends = F.concat(at, F.array(F.size(lines)))
        between = let(
            ends,
            lambda e: F.transform(
                e, lambda end, k: let(F.coalesce(F.get(at, k - 1), F.lit(-1)), lambda last: F.slice(lines, last + 2, end - last - 1))
            ),
        )
        return F.array_join(F.flatten(between), "\n")

    losing, whole = _split_by_key(docs.select(F.struct("*").alias("doc"), row.alias("row")), drops.select("row"))
    # The positions grow with the documents, so they are never sent to every task.
    joined = losing.join(drops.hint("merge"), "row", "left").select("doc", "at")
    joined = joined.union(whole.select("doc", F.lit(None).cast("array<int>")))
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    made = joined.select(
        "doc",
        F.struct(
            F.size(_lines(text)).cast("bigint").alias("n_lines"),
            F.coalesce(F.size("at"), F.lit(0)).cast("bigint").alias("n_dropped"),
            F.when(F.col("at").isNull(), text).otherwise(let(_lines(text), lambda x: kept(x, F.col("at")))).alias("kept_text"),
        ).alias("made"),
    )
    new = made.schema["made"].dataType.names
    return made.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in new), "made.*")
