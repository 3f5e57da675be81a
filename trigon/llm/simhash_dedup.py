"""Near-duplicate documents by SimHash fingerprints, joined with pigeonring filtering.

A fingerprint's 64 bits are cut into segments that form a ring. Two
fingerprints that differ in at most ``d`` bits agree fully in all but ``d``
segments, so equal values of these segments bring candidates together. On the
ring they also have a place from which every chain of consecutive segments
stays within its proportional share of the ``d`` differences; candidates
without such a chain are dropped before all their bits are compared.

Documents with equal fingerprints are one node, so a group of exact copies
costs one row in the join. Within a crowd of similar fingerprints only enough
links to connect it are made, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trigon.llm.texts import map_batches, map_texts, stored
from trigon.operators.components import connected_components

SHINGLE = 4  # words
MAX_BITS = 4
SEED = 42
FEW = 32  # fingerprints that share a key and are compared pair by pair
MANY = 50_000  # beyond these, fingerprints that share a key are linked by the points between them


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer, 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z are lowered, only ASCII blanks split
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at : at + (1 << 14)]
        counts += np.unpackbits(block.view("u1").reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (bigint) per row of ``docs``; a null text has no words."""
    return map_texts(docs, [id_col], text_col, "fingerprint bigint", lambda texts: [[fingerprint(t, shingle) for t in texts]])


def segment_masks(segments: int) -> list[int]:
    """Bit masks that cut 64 bits into consecutive segments of nearly equal width."""
    edges = [round(i * 64 / segments) for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def within(a: np.ndarray, b: np.ndarray, masks: list[int], max_bits: int) -> np.ndarray:
    """Which pairs of unsigned fingerprints differ in at most ``max_bits`` bits."""
    differ = np.atleast_1d(a ^ b)
    near = np.zeros(len(differ), bool)
    alive = np.arange(len(differ))
    parts = np.stack([np.bitwise_count(differ & np.uint64(m)) for m in masks])
    size = len(masks)
    chains = np.zeros((size, len(alive)), np.int64)
    viable = np.ones((size, len(alive)), bool)
    for length in range(1, size):
        for start in range(size):
            chains[start] += parts[(start + length - 1) % size]
        viable &= chains * size <= length * max_bits
        left = viable.any(0)
        if not left.all():
            alive, parts, chains, viable = alive[left], parts[:, left], chains[:, left], viable[:, left]
    near[alive] = np.bitwise_count(differ[alive]) <= max_bits
    return near


Links = Iterator[tuple[np.ndarray, np.ndarray]]


def _connect(group: np.ndarray, masks: list[int], max_bits: int) -> Links:
    """Links that connect a crowd as far as its near pairs do: each fingerprint is reached once."""
    while len(group) > 1:
        queue, group = [group[0]], group[1:]
        while queue and len(group):
            point = queue.pop()
            near = within(group, point, masks, max_bits)
            reached, group = group[near], group[~near]
            yield np.full(len(reached), point), reached
            queue.extend(reached)


def _between(group: np.ndarray, max_bits: int) -> Links:
    """Links from each fingerprint to all points within half of ``max_bits``.

    Two fingerprints share such a point just when they differ in at most
    ``max_bits`` bits, for even ``max_bits``. The work grows with the crowd,
    not with its square, and a crowd can be handed over in parts.
    """
    for n in range(max_bits // 2 + 1):
        for bits in combinations(range(64), n):
            yield group, group ^ np.uint64(sum(1 << b for b in bits))


def near_links(values: DataFrame, max_bits: int = MAX_BITS, few: int = FEW, many: int = MANY) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct bigint ``fingerprint`` values of ``values`` which differ in
    at most ``max_bits`` bits, directly or over others that do."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    # More segments make longer keys, which keep groups small in large tables, and more of them.
    count = values.count()
    segments = next(s for s in range(max_bits + 2, 65) if count <= 1 << (64 * (s - max_bits) // s) or s == max_bits + 5)
    masks = segment_masks(segments)
    chosen = [sum(c) for c in combinations(masks, segments - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    keys = F.array(
        *(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed))
    )

    def in_groups(table: np.ndarray, key: np.ndarray, value: np.ndarray) -> Links:
        """Links within the complete groups of sorted rows."""
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (table[1:] != table[:-1])])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(key)))
        for start, size in zip(starts[sizes > few], sizes[sizes > few]):
            group = value[start : start + size]
            yield from _connect(group, masks, max_bits) if size <= many else _between(group, max_bits)
        crowd = np.repeat(sizes > few, sizes)
        group_of = np.cumsum(new)
        for step in range(1, min(few, sizes.max())):
            pairs = np.flatnonzero((group_of[step:] == group_of[:-step]) & ~crowd[step:])
            if len(pairs):
                a, b = value[pairs], value[pairs + step]
                near = within(a, b, masks, max_bits)
                yield a[near], b[near]

    def links(batches) -> Links:
        waiting: list = []  # rows of a group that may go on in the next batch
        crowd = None  # the group's table and key, once it is too large to wait for its end
        for batch in batches:
            table, key, value = (batch.column(i).to_numpy() for i in range(3))
            value = value.view("u8")
            if crowd:
                more = (table == crowd[0]) & (key == crowd[1])
                yield from _between(value[more], max_bits)
                table, key, value = table[~more], key[~more], value[~more]
            if not len(table):
                continue
            crowd = None
            last = (table == table[-1]) & (key == key[-1])
            if waiting and (waiting[0][0][0], waiting[0][1][0]) != (table[0], key[0]):
                yield from in_groups(*map(np.concatenate, zip(*waiting)))
                waiting = []
            if not last.all():
                waiting.append((table[~last], key[~last], value[~last]))
                yield from in_groups(*map(np.concatenate, zip(*waiting)))
                waiting = []
            waiting.append((table[last], key[last], value[last]))
            if sum(len(rows[0]) for rows in waiting) > many:
                yield from _between(np.concatenate([rows[2] for rows in waiting]), max_bits)
                waiting, crowd = [], (table[-1], key[-1])
        if waiting:
            yield from in_groups(*map(np.concatenate, zip(*waiting)))

    def link(batches):
        for a, b in links(batches):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(x.view("i8")) for x in (a, b)], names=["a", "b"])

    rows = values.select("fingerprint", F.explode(keys).alias("k")).select("k.table", "k.key", "fingerprint")
    return map_batches(rows.repartition("table", "key").sortWithinPartitions("table", "key"), link, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` per row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that can be reached
    over links, the document's own included. Texts without words (null, empty
    or blank) have fingerprint 0 and are linked like others. Rows without an
    id are linked too, but give no ``component_id``: it is null where no
    document of the group has an id. Repeated rows are in the same group.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    values = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "fingerprint-values")
    nodes = connected_components(near_links(values, max_bits), "a", "b")
    grouped = values.join(nodes, values["fingerprint"] == nodes["node"], "left")
    grouped = grouped.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_value = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(of_value, "fingerprint").select(id_col, "fingerprint", "component_id")
