"""Finds stretches of text in which the same words come over and over, such as stuck generators and menus.

A run is a stretch of words that repeats with a period and cannot be made
longer. Suffixes of a text that start with the same words form classes. They
are united by decreasing length of the words they share, as in Kruskal's
algorithm, with their positions kept in order. Where two positions become
neighbours in a class and lie no farther apart than the words they share, a run
starts: the distance is its smallest period, the shared words tell its end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from trigon.llm.texts import map_texts

MIN_LENGTH = 24  # words
MIN_PERIODS = 3
WORDS_AT_ONCE = 1 << 17


class Run(NamedTuple):
    """Words ``start`` to ``start + length`` (exclusive), each equal to the one ``period`` words before it."""

    start: int
    length: int
    period: int


def _window_ranks(words: np.ndarray, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the windows of 1, 2, 4, 8... words at each position, and the positions of interest.

    Equal windows have equal ranks, and the last ranks put the suffixes in
    order. Once a window occurs only once, its rank is final, so that each
    round sorts only the others. Positions are of interest while windows of up
    to ``least`` words occur again.
    """
    n = len(words)
    _, number, sizes = np.unique(words, return_inverse=True, return_counts=True)
    rank = np.append((np.cumsum(sizes) - sizes)[number], -1)  # the end comes before all words
    at = np.flatnonzero(sizes[number] > 1)
    ranks, chosen, width = [rank.astype(np.int32)], at, 1
    while len(at):
        if width <= least:
            chosen = at
        keys = rank[at] * (n + 1) + rank[np.minimum(at + width, n)] + 1
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        same = keys[1:] == keys[:-1]
        place = np.arange(len(at))
        old = rank[at]
        group = np.maximum.accumulate(np.where(np.append(True, ~same), place, 0))
        old_group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        rank[at] = old + group - old_group
        ranks.append(rank.astype(np.int32))
        at = at[np.append(same, False) | np.append(False, same)]
        width *= 2
    return ranks, chosen


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> Iterator[Run]:
    """All runs of at least ``min_length`` words and ``min_periods`` (2 or more) periods, in no order.

    ``words`` holds a number for each word, equal for equal words.
    """
    least = -(-min_length * (min_periods - 1) // min_periods)  # a run has so many words after its first period
    ranks, at = _window_ranks(words, least)
    order = at[np.argsort(ranks[-1][at])]
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for power in reversed(range(len(ranks))):
        shared += (ranks[power][a + shared] == ranks[power][b + shared]) << power
    chosen = np.flatnonzero(shared >= least)
    chosen = chosen[np.argsort(-shared[chosen], kind="stable")]
    root = {p: p for p in at.tolist()}
    members = {p: [p] for p in root}
    for i, j, common in zip(a[chosen].tolist(), b[chosen].tolist(), shared[chosen].tolist()):
        into, gone = root[i], root[j]
        if len(members[into]) < len(members[gone]):
            into, gone = gone, into
        moved, positions = members.pop(gone), members[into]
        for p in moved:
            insort(positions, p)
        for p in moved:
            k = bisect_left(positions, p)
            for x, y in zip(positions[max(k - 1, 0) : k + 1], positions[max(k, 1) : k + 2]):
                period = y - x
                if (
                    root[x] != root[y]
                    and (min_periods - 1) * period <= common
                    and period + common >= min_length
                    and (x == 0 or words[x - 1] != words[y - 1])
                ):
                    yield Run(x, period + common, period)
        for p in moved:
            root[p] = into


def _collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words without those that a run repeats."""
    kept, done = [], 0
    for start, end in sorted((r.start + r.period, r.start + r.length) for r in runs):
        kept += words[done:start]
        done = max(done, end)
    return b" ".join(kept + words[done:]).decode()


def _scan(texts: list[str | None], min_length: int, min_periods: int) -> tuple[list[list[Run]], list[str]]:
    """Runs and collapsed text of each text. Texts go through the search together, each with word numbers of its own."""
    all_runs: list[list[Run]] = []
    collapsed: list[str] = []
    waiting: list[list[bytes]] = []
    numbers: list[int] = []

    def search() -> None:
        starts = np.cumsum([0, *map(len, waiting)])
        found: list[list[Run]] = [[] for _ in waiting]
        for run in find_runs(np.array(numbers, np.int64), min_length, min_periods):
            text = int(np.searchsorted(starts, run.start, "right")) - 1
            found[text].append(run._replace(start=run.start - int(starts[text])))
        all_runs.extend(map(sorted, found))
        collapsed.extend(map(_collapsed, waiting, found))
        waiting.clear()
        numbers.clear()

    for text in texts:
        words = (text or "").encode().split()  # bytes are split at ASCII blanks only
        if len(numbers) + len(words) > WORDS_AT_ONCE:
            search()
        # A word's number is the place where it comes first in its text.
        numbers.extend(map({}.setdefault, words, count(len(numbers))))
        waiting.append(words)
    search()
    return all_runs, collapsed


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_periods: int = MIN_PERIODS,
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``runs`` (start, length and period in words, in this order) and ``collapsed``.

    ``collapsed`` is the text without the words that a run repeats, the others
    joined by single blanks. Null, empty and blank texts have no runs and an
    empty ``collapsed``. Repeated rows and rows without an id are read like
    others; an empty table gives an empty result.
    """
    if min_periods < 2 or min_length < min_periods:
        raise ValueError("a run has two periods at least, each of one word at least")
    return map_texts(
        docs,
        [id_col],
        text_col,
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
        lambda texts: _scan(texts, min_length, min_periods),
    )
