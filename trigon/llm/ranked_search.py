"""Ranks documents for given items by the terms they have in common, without an index of the documents.

One Aho-Corasick automaton holds the terms of all items and is sent to every
task. It reads the texts as they are and counts the terms, each between
blanks so that no part of a longer term counts. A second step weighs the
counts by how rare a term is, adds them up per item, and keeps the best
documents of each part of the table, so that few rows meet at the end.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trigon.llm.texts import map_batches, map_texts, stored

TOP = 50
TERM_CHARS = 1 << 23  # characters of items whose terms go into one automaton
CELLS = 1 << 20  # documents times items that are added up at once
# Bytes of terms are letters, digits and everything beyond ASCII; A-Z are lowered, other characters become blanks.
_TERM_BYTES = (string.ascii_letters + string.digits).encode()
_TO_TERMS = bytes(ord(chr(b).lower()) if b in _TERM_BYTES else b if b >= 128 else 32 for b in range(256))


def split_terms(text: str | None) -> bytes:
    """The terms of a text with a blank before and after each."""
    return b" " + (text or "").encode().translate(_TO_TERMS) + b" "


def term_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds each of ``terms``, as a whole, in decoded ``split_terms`` and gives its number."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _counter(automaton: Broadcast) -> Callable[[list], tuple]:
    """Of each text: how many terms it has, which of the automaton's it holds, and how often."""

    def count(texts: list) -> tuple[list, list, list]:
        sizes, found, times = [], [], []
        for text in map(split_terms, texts):
            hits = Counter(number for _, number in automaton.value.iter(text.decode("latin-1")))
            sizes.append(len(text.split()))
            found.append(list(hits))
            times.append(list(hits.values()))
        return sizes, found, times

    return count


def _scorer(index: Broadcast, n_items: int, top: int, schema: StructType) -> Callable:
    """Sums up the scores of documents (doc, m, term, tf), in order of their ids, and returns those that may be among the best."""
    arrow = to_arrow_schema(schema)
    rows_at_once = max(1, CELLS // n_items)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        """The score of each document of a batch for each item."""
        weights, starts, item_of = index.value
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["term"]).to_numpy())
        term, tf = (batch[name].flatten().to_numpy() for name in ("term", "tf"))
        points = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * batch["m"].to_numpy()[row]))
        fan = starts[term + 1] - starts[term]  # each term counts for all items that hold it
        nth = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
        items = item_of[np.repeat(starts[term], fan) + nth]
        total = np.zeros((n_items, batch.num_rows), np.int64)
        np.add.at(total, (items, np.repeat(row, fan)), np.repeat(points, fan))
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((n_items, top), np.int64)  # the highest scores so far, the least of them first
        for batch in (b.slice(i, rows_at_once) for b in batches for i in range(0, b.num_rows, rows_at_once)):
            total = sums(batch)
            # Of equal scores the first counts, so later documents must do better than the least of the best.
            item, row = np.nonzero(total > best[:, :1])
            score = total[item, row]
            order = np.lexsort((-score, item))
            item, row, score = item[order], row[order], score[order]
            rank = np.arange(len(item)) - np.searchsorted(item, item)
            item, row, score, rank = (x[rank < top] for x in (item, row, score, rank))
            new = np.zeros_like(best)
            new[item, rank] = score
            best = np.sort(np.concatenate([best, new], axis=1), axis=1)[:, -top:]
            docs = batch["doc"].take(pa.array(row))
            yield pa.RecordBatch.from_arrays([docs, pa.array(item, pa.int32()), pa.array(score)], schema=arrow)

    return run


def _rank_block(docs: DataFrame, names: DataFrame, terms_of: list[set[bytes]], top: int) -> DataFrame:
    """``item``, ``rank``, ``doc`` and ``score`` of the best ``docs`` (doc, text) for a few items.

    ``terms_of`` holds the terms of each item, ``names`` its number in this list and its id.
    """
    context = docs.sparkSession.sparkContext
    terms = sorted(set().union(*terms_of))
    number = {term: i for i, term in enumerate(terms)}
    items_of: list[list[int]] = [[] for _ in terms]
    for item, own in enumerate(terms_of):
        for term in own:
            items_of[number[term]].append(item)

    automaton = context.broadcast(term_automaton(terms))
    counts = map_texts(docs, ["doc"], "text", "n bigint, term array<int>, tf array<bigint>", _counter(automaton))
    counts = stored(counts, "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(terms), np.int64)
    for row in counts.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("term").alias("n")).collect():
        weights[row.term] = term_weight(total.documents, row.n)  # one row per term of the items
    starts = np.cumsum([0, *map(len, items_of)])
    index = context.broadcast((weights, starts, np.array([i for own in items_of for i in own], np.int64)))

    # Decimals do not overflow where long documents meet large tables.
    length = F.expr(f"50 + (50 * cast(n AS decimal(19, 0)) * {total.documents}) div {total.terms or 1}")
    scored = counts.filter(F.size("term") > 0).select("doc", length.alias("m"), "term", "tf").sortWithinPartitions("doc")
    schema = StructType([scored.schema["doc"], *StructType.fromDDL("number int, score bigint")])
    found = map_batches(scored, _scorer(index, len(terms_of), top, schema), schema)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("doc"))
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return found.join(F.broadcast(names), "number").select("item", "rank", "doc", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    term_chars: int = TERM_CHARS,
) -> DataFrame:
    """Per item the ``top`` documents with the highest scores above 0: ``item_id_col``, ``rank``, ``id_col``, ``score``.

    Terms are runs of letters and digits, A-Z lowered; all characters beyond
    ASCII belong to terms. A term scores more the rarer it is among the
    documents, the more often a document holds it and the shorter the document
    is. Equal scores go by ascending id, rows without an id first. Null and
    empty texts have no terms and are never found. Rows of ``items`` that
    repeat an id, or have none, are one item with the terms of all of them.
    Repeated rows of ``docs`` are documents of their own. An empty table on
    either side gives an empty result.

    Items with more than ``term_chars`` characters in all are handled in
    blocks, each with an automaton of about this size and a reading of ``docs``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // term_chars
    texts = items.groupBy("item").agg(F.collect_list("text").alias("texts"))
    name_schema = StructType.fromDDL("number int").add(items.schema["item"])
    schema = StructType([items.schema["item"], *StructType.fromDDL("rank int"), docs.schema["doc"], *StructType.fromDDL("score bigint")])
    parts = []
    for block in range(blocks):
        rows = texts.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        terms_of = [set(b" ".join(map(split_terms, row.texts)).split()) for row in rows]
        if any(terms_of):
            names = spark.createDataFrame([(i, row.item) for i, row in enumerate(rows)], name_schema)
            parts.append(_rank_block(docs, names, terms_of, top))
    found = reduce(DataFrame.union, parts, spark.createDataFrame([], schema)) if len(parts) != 1 else parts[0]
    return found.toDF(item_id_col, "rank", id_col, "score")
