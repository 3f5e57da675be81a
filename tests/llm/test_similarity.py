import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.rows import documents, empty_documents, odd_documents
from trigon.llm.decontamination import find_contamination
from trigon.llm.simhash_dedup import fingerprint, near_duplicate_groups, near_links
from trigon.operators.components import connected_components


def groups_of(values):
    """For each unsigned fingerprint the position of the first one that it reaches."""
    first = list(range(len(values)))
    for i in range(len(values)):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4)
        least = min(first[j] for j in near)
        old = {first[j] for j in near}
        first = [least if f in old else f for f in first]
    return first


def test_fingerprint_equals_its_definition():
    for text in ["", "one", "A b C", "a b c d", "É x\ty\x0bz  A " * 7]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text) % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("few, many, at_once", [(32, 50_000, 10_000), (2, 50_000, 7), (2, 60, 10_000), (2, 5, 7)])
def test_links_connect_what_is_near(spark, few, many, at_once):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", at_once)
    rnd = np.random.default_rng(4)
    values = set()
    for centre, changes in ((0x1234_5678_9ABC_DEF0, 5), (0xFEDC_0000_1111_2222, 9)):
        for _ in range(80):
            values.add(centre ^ sum({1 << int(b) for b in rnd.integers(0, 64, rnd.integers(0, changes))}))
    values = np.array(sorted(values), np.uint64)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(near_links(rows, 4, few, many), "a", "b").collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    made = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    expected = groups_of(values)
    assert [made.index(m) for m in made] == [expected.index(e) for e in expected]


def test_copies_and_odd_rows_are_grouped(spark):
    rnd = random.Random(1)
    text = " ".join(f"w{rnd.randint(0, 9999)}" for _ in range(600))
    docs = documents(spark, [text, "another text of its own", text.upper(), text.replace(text.split()[300], "changed"), *[text] * 40])
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == {i: 1 if i == 1 else 0 for i in range(44)}
    odd = near_duplicate_groups(odd_documents(spark)).collect()
    assert len(odd) == 11
    assert sorted(str(r.doc_id) for r in odd if r.component_id == 0) == ["0", "1", "2", "None"]
    assert near_duplicate_groups(empty_documents(spark)).count() == 0


def hits(text, items):
    def words_of(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))

    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        passage = words_of(passage)
        size = min(10, len(passage))
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    rnd = random.Random(8)
    items = [(i, " ".join(rnd.choice("abcé") for _ in range(n))) for i, n in enumerate([0, 1, 4, 7, 9, 10, 11, 25, 40, 60])]
    items += [(None, items[8][1]), (9, items[7][1]), (3, None), (8, items[8][1])]
    items = [(i, t) for i, t in items if t != items[1][1]]  # a single letter would hit nearly all words
    texts = []
    for _ in range(120):
        parts = [" ".join(rnd.choice("abcdé") for _ in range(rnd.randint(0, 30))) for _ in range(3)]
        passage = (rnd.choice(items)[1] or "").split()
        start = rnd.randint(0, 5)
        texts.append(f"{parts[0]}, {'-'.join(passage[start : start + rnd.randint(5, 60)]).upper()}! {parts[1]}")
    docs = documents(spark, texts).union(odd_documents(spark))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    made = sorted((r.n_words, r.n_hit, r.item_ids) for r in find_contamination(docs, table).collect())
    assert made == sorted(hits(r.text, items) for r in docs.collect())
    assert find_contamination(docs, table.limit(0)).filter("n_hit > 0").count() == 0
    assert find_contamination(empty_documents(spark), table).count() == 0
