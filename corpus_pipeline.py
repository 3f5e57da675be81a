"""Prepares documents for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept and returns
those that it keeps, with the columns of the documents table; the last one
returns their token ids. Every stage's result is written as a table before the
next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.config import new_work_dir
from trigon.llm.decontamination import find_contamination
from trigon.llm.host_quality import keep_good_documents
from trigon.llm.line_dedup import drop_shared_lines
from trigon.llm.queries import PIECE_MODEL, vocabulary
from trigon.llm.sentencepiece_codec import encode_texts
from trigon.llm.simhash_dedup import near_duplicate_groups
from trigon.llm.texts import stored
from trigon.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the quality rules or whose source is rejected."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that many documents share, and counts the characters of changed texts anew.

    Every row stays, null and empty texts as they are; an empty table stays empty.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # Packed together, the other columns can have any name.
    lines = drop_shared_lines(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    changed = F.col("n_dropped") > 0
    made = {c: F.col("others")[c] for c in others} | {"doc_id": F.col("doc_id")}
    made["text"] = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    if "n_chars" in others:
        made["n_chars"] = F.when(changed, F.length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(made["n_chars"])
    return lines.select(*(made[c].alias(c) for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    # Ids can be missing or repeated, so each row gets a number, which has to be stored to stay the same.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    rank = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = near_duplicate_groups(rows.select(rank.alias("rank"), "doc.text"), id_col="rank")
    copies = stored(groups.filter("rank != component_id").select("rank.row"), "copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    # The text's hash tells rows apart that have no id.
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = find_contamination(docs.select(key.alias("key"), "text"), read_table(spark, sf_dir, "benchmark"), id_col="key")
    hit = stored(found.filter("n_hit > 0").select("key.*").toDF("hit_id", "hit_hash").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_hash"])
    return docs.join(hit, same, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, as little-endian 32-bit integers."""
    ids = encode_texts(docs, vocabulary(PIECE_MODEL))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
