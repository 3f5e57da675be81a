import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, empty_documents, odd_documents
from trigon.llm.host_quality import MEASURES, judge_documents, keep_good_documents
from trigon.llm.line_dedup import _split_by_key, drop_shared_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = "All rights reserved by the authors of this page"


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    starts = {}
    for i in range(len(words) - 7):
        starts.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {k for places in starts.values() if len(places) > 1 for i in places for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice(["a", "b#", "é\n", "c\td"]) for _ in range(rnd.randint(0, 60))) for _ in range(150)]
    docs = documents(spark, texts).union(odd_documents(spark))
    expected = sorted(measured(r.text) for r in docs.collect())
    assert sorted(tuple(r) for r in judge_documents(docs).select(MEASURES).collect()) == expected


def test_a_failing_host_takes_its_good_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(40))
    docs = documents(spark, [good] * 50, source="fine")
    for i in range(4):
        docs = docs.union(documents(spark, [good] * 20 + ["too short"] * i, source=f"usual{i}"))
    docs = docs.union(documents(spark, ["too short"] * 300 + [good], source="junk")).union(documents(spark, [good], source=None))
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    judged = docs.join(judge_documents(docs), "doc_id")
    assert {r.source for r in judged.filter("host_rejected").select("source").distinct().collect()} == {"junk"}
    assert judged.filter("kept").count() == 50 + 80 + 1
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(judged.filter("kept").select(docs.columns).collect(), key=str)
    assert judge_documents(empty_documents(spark)).count() == keep_good_documents(empty_documents(spark)).count() == 0


def test_one_fault_does_not_reject_a_host_with_one_document(spark):
    good = " ".join(f"w{i}" for i in range(40))
    faulty = good + "".join(f" ##{i}##" for i in range(40))
    docs = documents(spark, [good] * 180 + [faulty] * 20).withColumn("source", F.concat(F.lit("host"), "doc_id"))
    assert judge_documents(docs).filter("kept").count() == 200


def without_shared_lines(rows):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = {}
    for row in rows:
        for line in (row.text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(-1 if row.doc_id is None else row.doc_id)
    keeper = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    made = []
    for row in rows:
        own = -1 if row.doc_id is None else row.doc_id
        lines = (row.text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), own) == own]
        made.append((own, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(made)


def test_shared_lines_equal_brute_force(spark):
    texts = [f"{SHARED}\n  {SHARED.upper()}\t\nown {i}\n\n{SHARED[:39]}\nÉ{SHARED}\né{SHARED if i < 4 else ''}" for i in range(9)]
    docs = documents(spark, [*texts, SHARED, f"\n{SHARED}\n"]).union(odd_documents(spark).withColumn("text", F.concat("text", F.lit(f"\n{SHARED}"))))
    found = drop_shared_lines(docs)
    made = sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect())
    assert made == without_shared_lines(docs.collect())
    assert drop_shared_lines(empty_documents(spark)).count() == 0
    # Columns may have any name; those named like a result are replaced.
    clashing = docs.withColumns({c: F.lit(7) for c in ("row", "at", "doc", "slot", "n_lines")})
    again = drop_shared_lines(clashing).collect()
    assert {(r.row, r.at, r.doc, r.slot) for r in again} == {(7, 7, 7, 7)}
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in again) == made


def test_few_bits_split_rows_without_loss(spark):
    rows = spark.range(2000).select(F.struct("id").alias("row"))
    keys = rows.filter("row.id % 100 = 0")
    for bits in (8, 26):
        hit, missed = _split_by_key(rows, keys, bits)
        assert hit.union(missed).distinct().count() == 2000 == hit.count() + missed.count()
        assert missed.join(keys, "row").count() == 0
        assert hit.count() >= 20
