"""Mixes the documents of several sources so that each source gets its share of the words, evenly spread.

The mix is a row of slots of equal size. The golden ratio's multiples, which
leave no part of the unit interval empty for long, are mapped through the
sources' cumulative shares and so give each slot its source. The n-th slot of
a source takes the n-th block of its shuffled words, over and over where a
source is short. Only DataFrame functions are used. Running sums are made in
two steps, over and within buckets, so that no task sees a whole source.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigon.llm.texts import stored

BLOCK = 256  # words
MAX_REPEATS = 3
SEED = 42
WORD = "[^\\x20\\x09-\\x0D]+"
# The golden ratio's fraction, and 1, in units of 2^-31. Slots start over after 2^31, still evenly spread.
GOLDEN, UNIT = 1_327_217_885, 1 << 31


def running_sum(rows: DataFrame, bucket: Column, order: list[str], value: Column, groups: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over the earlier rows of the same ``key``, by ``bucket``, then ``order``.

    With as many buckets as a bucket has rows, no window is larger than the
    root of the rows. The columns of ``groups``, a row per key, are added.
    """
    earlier = (Window.unboundedPreceding, -1)
    rows = rows.withColumns({"bucket": bucket, "value": value})
    sums = rows.groupBy("key", "bucket").agg(F.sum("value").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("key").orderBy("bucket").rowsBetween(*earlier))
    sums = sums.select("key", "bucket", F.coalesce(before, F.lit(0)).alias("offset"))
    if groups is not None:
        sums = sums.join(groups, "key")
    inside = F.sum("value").over(Window.partitionBy("key", "bucket").orderBy(*order).rowsBetween(*earlier))
    joined = rows.join(sums, ["key", "bucket"]).withColumn("before", (F.col("offset") + F.coalesce(inside, F.lit(0))).cast("bigint"))
    return joined.drop("bucket", "value", "offset")


def with_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: the sum of all sizes shared by weight, none above ``max_repeats`` sizes.

    What a source cannot take is shared anew among the others, round by round.
    """
    limit = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:
        full = limit <= F.col("weight") * per_weight
        sums = sources.agg(F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        more = (total - (sums.taken or 0)) / sums.weight if sums.weight else 0.0
        if more <= per_weight:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * per_weight))
        per_weight = more


def slot_keys(sources: DataFrame, slots: int) -> DataFrame:
    """``slot`` from 0 to ``slots`` and the ``key`` of its source; sources have slots in proportion to their ``target``."""
    to = F.sum("target").over(Window.orderBy("key"))  # over a row per source
    ends = stored(sources.filter("target > 0").select("key", to.alias("to"), (F.lag(to, 1, 0.0).over(Window.orderBy("key"))).alias("from")), "shares")
    size = ends.agg(F.count("key").alias("n"), F.max("to").alias("to")).first()
    if not size.n:
        slots = 0
    cells = 4 * max(size.n, 1)  # a slot meets only the sources that reach into its cell of the interval

    def cell(point: Column) -> Column:
        return F.floor(point / F.lit(size.to or 1.0) * cells)

    wide = ends.withColumn("cell", F.explode(F.sequence(cell(F.col("from")), cell(F.col("to")))))
    point = (F.col("id") % UNIT * GOLDEN % UNIT) / UNIT * F.lit(size.to or 1.0)
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", cell(F.col("point")))
    return points.join(wide, "cell").filter((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to"))).select("slot", "key")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block: int = BLOCK,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``size`` (words), ``source_size``, ``target``, ``taken`` and ``places``.

    ``weights`` has ``source_col`` and a positive ``weight`` for each source, null
    included where documents have none; documents of other sources are left
    out of the result. The mix is as large as these documents together. ``places`` lists
    which words go where: ``slot``, ``first`` (the first of them) and
    ``words``. Sorted by slot they are the mix. The last blocks of a source
    that has run out of slots follow after all slots.

    A source's ``target`` is its share by weight, ``max_repeats`` times its
    size at most, and ``taken`` adds up to it. Texts without words, null ones
    included, take no place. Rows that repeat an id are documents of their own. The
    result depends only on ids, sizes and ``seed``. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("bigint")
    key = F.struct(F.col(source_col).alias("source"))  # structs are equal where both hold null
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), key.alias("key"), size.alias("size"))
    rows = stored(rows.withColumn("place", F.xxhash64("id", F.lit(seed))), "document-sizes")
    sources = rows.groupBy("key").agg(F.sum("size").alias("source_size")).join(weights.select(key.alias("key"), "weight"), "key")
    sources = with_targets(stored(sources, "source-sizes"), max_repeats)
    sources = stored(sources.withColumn("limit", F.round("target").cast("bigint")), "source-targets")

    slots = int(sources.agg(F.sum(F.ceil(F.col("limit") / block))).first()[0] or 0)
    nth = running_sum(slot_keys(sources, slots), F.floor(F.col("slot") / (isqrt(slots) + 1)), ["slot"], F.lit(1))
    nth = nth.select("key", F.col("before").alias("block"), "slot")

    buckets = isqrt(rows.count()) + 1
    placed = running_sum(rows, F.pmod("place", F.lit(buckets)), ["place", "id", "size"], F.col("size"), sources)

    def pieces(repeat: Column) -> Column:
        """Where the document lies in the ``repeat``-th copy of its source, cut into blocks."""
        begin = repeat * F.col("source_size") + F.col("before")
        end = F.least(begin + F.col("size"), F.col("limit"))

        def piece(number: Column) -> Column:
            first = F.greatest(begin, number * block)
            return F.struct(number.alias("block"), (first - begin).alias("first"), (F.least(end, (number + 1) * block) - first).alias("words"))

        cut = F.transform(F.sequence(F.floor(begin / block), F.floor((end - 1) / block)), piece)
        return F.when(end > begin, cut)

    repeats = F.sequence(F.lit(0).cast("bigint"), F.lit(max_repeats - 1).cast("bigint"))
    cut = placed.withColumn("piece", F.explode_outer(F.flatten(F.array_compact(F.transform(repeats, pieces)))))
    # Documents that take no place get block numbers of their own, so that they don't meet in one task.
    cut = cut.withColumn("block", F.coalesce("piece.block", -1 - F.col("row"))).join(nth, ["key", "block"], "left")
    place = F.struct(F.coalesce("slot", F.col("block") + slots).alias("slot"), "piece.first", "piece.words")
    found = cut.groupBy("row").agg(
        *(F.first(c).alias(c) for c in ("id", "size", "source_size", "target")),
        F.coalesce(F.sum("piece.words"), F.lit(0)).cast("bigint").alias("taken"),
        F.sort_array(F.collect_list(F.when(F.col("piece").isNotNull(), place))).alias("places"),
    )
    return found.drop("row").withColumnRenamed("id", id_col)
