"""Finds passages of benchmark items in documents by winnowing.

Of every six consecutive five-word grams the one with the smallest hash is
kept as a fingerprint. Two texts that share ten consecutive words share these
six grams, so they keep the same one. Fingerprints of documents and items are
joined, and each hit is extended word by word to both sides; a document's
words are hit where ten of them in a row agree with the item's.

Items of fewer than ten words are looked for as a whole.
"""

from __future__ import annotations

import string

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trigon.llm.texts import Memo, let, map_texts, stored

GRAM = 5
WINDOW = 6  # grams
SPAN = GRAM + WINDOW - 1  # every shared run of so many words is found
FILTER_BITS = 24
SPOT = "hash bigint, at int, gram string, before array<string>, after array<string>"
# Bytes of words are digits, lower-case letters and everything beyond ASCII; others become blanks.
_KEPT = string.ascii_lowercase + string.digits
_TO_WORDS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).lower() in _KEPT else b if b >= 128 else 32 for b in range(256)
)
_word_hashes = Memo(xxh64_intdigest)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def _gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    count = len(hashes) - size + 1
    mixed = np.full(max(count, 0), size, np.uint64)
    for i in range(size if count > 0 else 0):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _winnowed(grams: np.ndarray) -> np.ndarray:
    """Positions of grams that are the smallest of some window."""
    if len(grams) < WINDOW:
        return np.arange(0)
    smallest = sliding_window_view(grams, WINDOW).min(1)
    around = np.pad(smallest, WINDOW - 1)
    return np.flatnonzero(sliding_window_view(around, WINDOW).max(1) == grams)


def _spots(words: list[bytes], sizes: list[int], wanted: np.ndarray | None) -> list[dict]:
    """Fingerprints of a text with the words around them: winnowed grams, and all runs of the short ``sizes``.

    ``wanted`` is a bit field; fingerprints whose bit is not set are left out.
    """
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    grams = _gram_hashes(hashes, GRAM)
    chosen = _winnowed(grams)
    found = [(GRAM, SPAN - GRAM, chosen, grams[chosen])]
    for size in sizes:
        # Runs that are whole items have hashes of their own, so they never meet winnowed grams.
        runs = ~_gram_hashes(hashes, size)
        found.append((size, 0, np.arange(len(runs)), runs))
    spots = []
    for size, around, places, values in found:
        if wanted is not None:
            slots = values >> np.uint64(64 - FILTER_BITS)
            hit = (wanted[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
            places, values = places[hit], values[hit]
        for at, value in zip(places.tolist(), values.view(np.int64).tolist()):
            text = [w.decode() for w in words[max(0, at - around) : at + size + around]]
            start = min(at, around)
            spots.append(
                {
                    "hash": value,
                    "at": at,
                    "gram": " ".join(text[start : start + size]),
                    "before": text[:start][::-1],
                    "after": text[start + size :],
                }
            )
    return spots


def _item_spots(text: str | None) -> list[dict]:
    words = split_words(text)
    if len(words) >= SPAN:
        return _spots(words, [], None)
    return _spots(words, [len(words)], None) if words else []


def _bit_field(items: DataFrame) -> np.ndarray:
    """A bit field of fixed size with a bit set for each item fingerprint."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = items.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    field = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words.collect():  # at most as many rows as the field has words
        field[row.word] = row.bits
    return field.view(np.uint64)


def _common(a: Column, b: Column) -> Column:
    """How many first elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return let(same, lambda s: F.when(F.array_contains(s, False), F.array_position(s, False) - 1).otherwise(F.size(s)))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words inside shared passages) and ``item_ids``
    (sorted ids, as strings, of the items found).

    Words are runs of letters and digits, A-Z lowered; all characters beyond
    ASCII belong to words. Null texts have no words and are never hit. Rows of
    ``items`` that repeat an id count as one item; items without an id hit
    words but are not listed. An empty table of items hits nothing.
    """
    marked = map_texts(
        items.select(F.col(item_id_col).cast("string").alias("item"), item_text_col),
        ["item"],
        item_text_col,
        f"size int, spots array<struct<{SPOT}>>",
        lambda texts: [[len(split_words(t)) for t in texts], [_item_spots(t) for t in texts]],
    )
    index = stored(
        marked.select("item", F.least("size", F.lit(SPAN)).alias("need"), F.inline("spots")).drop("at").distinct(), "item-spots"
    )
    sizes = sorted(r.need for r in index.filter(F.col("need") < SPAN).select("need").distinct().collect())
    wanted = _bit_field(index)

    def scan(texts: list) -> tuple[list, list]:
        words = [split_words(t) for t in texts]
        return [len(w) for w in words], [_spots(w, sizes, wanted) for w in words]

    scanned = map_texts(docs, [id_col], text_col, f"n_words bigint, spots array<struct<{SPOT}>>", scan)
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "document-spots")
    spots = scanned.select("row", F.inline("spots"))
    known = index.select("hash", "gram", "item", "need", F.col("before").alias("b"), F.col("after").alias("a"))
    pairs = spots.join(known, ["hash", "gram"]).withColumns(
        {"left": _common(F.col("before"), F.col("b")), "right": _common(F.col("after"), F.col("a"))}
    )
    length = F.size(F.split("gram", " "))
    runs = pairs.filter(F.col("left") + length + F.col("right") >= F.col("need")).select(
        "row", "item", F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + length + F.col("right")).alias("end")).alias("run")
    )
    hits = runs.groupBy("row").agg(F.sort_array(F.collect_set("run")).alias("runs"), F.sort_array(F.collect_set("item")).alias("item_ids"))
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda acc, r: F.struct(
            (acc["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(acc["end"], r["start"]))).alias("n"),
            F.greatest(acc["end"], r["end"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )
    hits = hits.select("row", covered.alias("n_hit"), "item_ids")
    return scanned.drop("spots").join(hits, "row", "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
