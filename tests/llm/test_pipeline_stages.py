import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, empty_documents, odd_documents
from trigon.llm.queries import PIECE_MODEL, vocabulary
from trigon.llm.sentencepiece_codec import encode_texts

PASSAGE = " ".join(f"secret{i}" for i in range(14))
SHARED = "All rights reserved by the authors of this page"


def prose(name, words=80):
    return "".join(f"{name}{i} " for i in range(words))


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_near_dedup_keeps_one_row_per_group_with_null_and_repeated_ids(spark):
    copied, twice, nameless = map(prose, ("copied", "twice", "nameless"))
    unique = [prose(word) for word in ("red", "green", "blue")]
    rows = [(1, copied), (None, copied), (5, copied), (None, unique[0]), (None, unique[1]), (5, unique[2])]
    rows += [(2, twice), (2, twice), (None, nameless), (None, nameless)]
    docs = spark.createDataFrame([(i, t, None, "s", "x", "y", "z") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, copied), (None, unique[0]), (None, unique[1]), (5, unique[2]), (2, twice), (None, nameless)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_line_dedup_changes_only_texts_that_lose_lines(spark):
    docs = documents(spark, [f"own {i}\n{SHARED}" for i in range(6)]).union(odd_documents(spark))
    docs = docs.withColumns({"n_chars": F.lit(-1), "n_lines": F.lit(-2), "others": F.lit(-3), "row": F.lit(-4)})
    expected = docs.withColumns(
        {
            "text": F.when(F.col("text").endswith(SHARED) & (F.col("doc_id") < 5), F.concat(F.lit("own "), "doc_id")).otherwise(F.col("text")),
            "n_chars": F.when(F.col("text").endswith(SHARED) & (F.col("doc_id") < 5), 5).otherwise(F.col("n_chars")),
        }
    )
    made = corpus_pipeline.line_dedup(spark, docs, "")
    assert made.columns == docs.columns
    assert rows_of(made) == rows_of(expected)
    assert corpus_pipeline.line_dedup(spark, empty_documents(spark), "").count() == 0


def with_benchmark(spark, folder):
    items = spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_decontamination_drops_documents_with_a_passage(spark, tmp_path):
    folder = with_benchmark(spark, tmp_path)
    hit = documents(spark, [f"before {PASSAGE.upper()}, after", PASSAGE]).withColumn("doc_id", F.when(F.col("doc_id") > 0, 3))
    docs = odd_documents(spark).withColumn("n_hit", F.lit(1))
    kept = corpus_pipeline.decontamination(spark, docs.union(hit.withColumn("n_hit", F.lit(1))), folder)
    assert rows_of(kept) == rows_of(docs)
    assert corpus_pipeline.decontamination(spark, empty_documents(spark), folder).count() == 0


def test_all_stages_in_a_row(spark, tmp_path):
    folder = with_benchmark(spark, tmp_path)
    texts = [f"{prose(f'good{i}x')}\n{SHARED}" for i in range(6)]
    others = [prose("twin"), prose("twin"), "too short", f"{prose('leak')} {PASSAGE}", None, ""]
    documents(spark, texts + others).write.parquet(f"{folder}/documents.parquet")
    expected = [text if i == 5 else prose(f"good{i}x") for i, text in enumerate(texts)] + [prose("twin")]
    encoded = encode_texts(documents(spark, expected), vocabulary(PIECE_MODEL)).select("doc_id", "ids")
    made = corpus_pipeline.run(spark, folder)
    assert rows_of(made.select("doc_id", "ids")) == rows_of(encoded)
    assert all(r.n_tokens == len(np.frombuffer(r.ids, np.uint32)) for r in made.collect())
