from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, empty_documents, odd_documents
from trigon.llm.source_mix import mix_sources, slot_keys, with_targets


def weighted(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def sized(spark, sizes, source, first_id=0):
    docs = documents(spark, [" \n".join(["w"] * n) for n in sizes], source=source)
    return docs.withColumn("doc_id", F.col("doc_id") + first_id)


def targets(sizes, weights, repeats=3):
    """Shares by weight; sources above their limit stop there and the rest is shared anew."""
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        found = {s: repeats * sizes[s] if s in full else rest * w / open_weight for s, w in weights.items()}
        over = {s for s in found if found[s] > repeats * sizes[s] and s not in full}
        if not over:
            return found
        full |= over


def test_shares_follow_weights_up_to_the_limit(spark):
    sizes = {"a": 100, "b": 10, "c": 5000, "d": 0, None: 40}
    weights = {"a": 5.0, "b": 5.0, "c": 1.0, "d": 2.0, None: 1.0}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "s string, source_size bigint, weight double")
    assert {r.s: r.target for r in with_targets(rows).collect()} == pytest.approx(targets(sizes, weights))


def test_slots_are_spread_evenly(spark):
    shares = {"a": 50.0, "b": 30.0, "c": 19.0, "d": 1.0, "e": 0.0}
    rows = spark.createDataFrame([((s,), t) for s, t in shares.items()], "key struct<source: string>, target double")
    slots = sorted((r.slot, r.key.source) for r in slot_keys(rows, 2000).collect())
    assert [slot for slot, _ in slots] == list(range(2000))
    seen = Counter()
    for slot, source in slots:
        seen[source] += 1
        assert all(abs(seen[s] - t / 100 * (slot + 1)) < 4 for s, t in shares.items())


def test_mix_is_made_of_whole_blocks_of_its_sources(spark):
    docs = sized(spark, [7, 0, 90, 3] * 20, "a").union(sized(spark, [400, 1, 50], "b", 100)).union(sized(spark, [33] * 40, None, 200))
    docs = docs.union(docs.filter("doc_id = 102")).union(odd_documents(spark).filter("doc_id < 7").withColumn("doc_id", F.col("doc_id") + 300))
    weights = {"a": 1.0, "b": 5.0, None: 2.0, "s": 1.0}
    mix = mix_sources(docs, weighted(spark, weights), block=16).collect()
    again = mix_sources(docs.repartition(7), weighted(spark, weights), block=16).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))
    assert len(mix) == docs.count()

    source_of = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target, blocks = Counter(), Counter(), {}, defaultdict(list)
    for row in mix:
        source = source_of[row.doc_id]
        sizes[source] += row["size"]
        taken[source] += row.taken
        target[source] = row.target
        assert row.taken == sum(p.words for p in row.places) <= 3 * row["size"]
        times = Counter(i for p in row.places for i in range(p.first, p.first + p.words))
        assert set(times) <= set(range(row["size"]))
        assert not times or max(times.values()) - min(times[i] for i in range(row["size"])) <= 1
        for p in row.places:
            blocks[p.slot, source].append(p.words)
    assert target == pytest.approx(targets(sizes, weights))
    assert {s: taken[s] for s in target} == {s: round(t) for s, t in target.items()}
    assert sum(sum(words) != 16 for words in blocks.values()) <= len(weights)  # only a source's last block is shorter


def test_documents_without_words_or_weight(spark):
    weights = weighted(spark, {"s": 1.0})
    assert mix_sources(empty_documents(spark), weights).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [None, "", " "]), weights).collect()] == [0, 0, 0]
    assert mix_sources(documents(spark, ["a"], source="t"), weights).count() == 0
