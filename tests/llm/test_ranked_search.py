import math
import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, empty_documents, odd_documents
from trigon.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def ranked(docs, items, top):
    split = [(row.doc_id, terms(row.text)) for row in docs]
    split = [(i, t) for i, t in split if t]
    count, total = len(split), sum(len(t) for _, t in split)
    found = []
    for item in {row.item_id for row in items}:
        wanted = {t for row in items if row.item_id == item for t in terms(row.text)}
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in own for _, own in split) + 1))) for t in wanted}
        scores = []
        for doc, own in split:
            m = 50 + 50 * len(own) * count // total
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t, w in weight.items())
            scores.append((-score, doc is not None, doc))
        scores = sorted(s for s in scores if s[0] < 0)[:top]
        found += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(scores)]
    return sorted(found, key=str)


def items_of(spark, texts):
    """Items with a null id and a repeated one among them."""
    return spark.createDataFrame([(None if i == 3 else i % 12, t) for i, t in enumerate(texts)], "item_id bigint, text string")


def test_ranks_equal_brute_force(spark):
    rnd = random.Random(8)
    vocabulary = ["a", "An", "ant", "ante", "é", "É", "x1", "1", "1x", "日本", "b_c", "c"] + [f"w{i}" for i in range(30)]
    texts = [rnd.choice([" ", "-", "\n", "\x00 "]).join(rnd.choices(vocabulary, k=rnd.randint(0, 40))) for _ in range(150)]
    docs = documents(spark, texts + texts[:60] + texts[:60]).union(odd_documents(spark)).repartition(5)
    items = items_of(spark, [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 9))) for _ in range(14)] + [None, "", "?!", "unknown"])
    for top, chars in ((7, 1 << 20), (50, 40)):
        expected = ranked(docs.select("doc_id", "text").collect(), items.collect(), top)
        made = rank_documents(docs, items, top, term_chars=chars)
        assert made.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, made.collect()), key=str) == expected


def test_empty_tables_give_no_ranks(spark):
    items = items_of(spark, ["a b"])
    assert rank_documents(empty_documents(spark), items).count() == 0
    assert rank_documents(documents(spark, [None, "", "?"]), items).count() == 0
    assert rank_documents(documents(spark, ["a b"]), items.filter(F.lit(False))).count() == 0
    assert rank_documents(documents(spark, ["a b"]), items_of(spark, [None, "."])).count() == 0
