import random

import numpy as np
import pytest

from tests.llm.rows import documents, empty_documents, odd_documents
from trigon.llm.periodic_runs import find_runs, periodic_runs


def runs_by_trying_all(words, min_length, min_periods):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_periods * period):
                stretch = words[start:end]
                if all(stretch[q:] != stretch[:-q] for q in range(1, period)):
                    found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def made_texts(rnd, count):
    """Texts of few different words, many with a repeated stretch inside; made up for the test."""
    for _ in range(count):
        words = [rnd.choice("abc") for _ in range(rnd.randint(0, 30))]
        for _ in range(rnd.randint(0, 3)):
            unit = [rnd.choice("abcdé") for _ in range(rnd.randint(1, 9))]
            words += (unit * rnd.randint(1, 12))[: rnd.randint(1, 60)] + [rnd.choice("ab")] * rnd.randint(0, 2)
        yield words


@pytest.mark.parametrize("min_length, min_periods", [(24, 3), (6, 2), (2, 2), (10, 4)])
def test_runs_equal_those_found_by_trying_all_periods(min_length, min_periods):
    for words in made_texts(random.Random(min_length), 300):
        first = {}
        numbers = np.array([first.setdefault(w, i) for i, w in enumerate(words)], np.int64)
        assert sorted(find_runs(numbers, min_length, min_periods)) == runs_by_trying_all(words, min_length, min_periods)


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents_equal_brute_force(spark):
    texts = [" ".join(words) for words in made_texts(random.Random(3), 400)]
    docs = documents(spark, [*texts, "a " * 40_000, "x\ty\n" * 30 + "y"]).union(odd_documents(spark))
    expected = []
    for row in docs.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else runs_by_trying_all(words[:3000], 24, 3)
        expected.append((str(row.doc_id), runs, without_repeats(words, runs)))
    found = [(str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert periodic_runs(empty_documents(spark)).count() == 0
