"""Jobs over the tables of a folder: each applies one operator to a whole table and returns short digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.config import new_work_dir
from trigon.llm.decontamination import find_contamination
from trigon.llm.host_quality import judge_documents
from trigon.llm.language_id import identify_languages, train_tagger
from trigon.llm.line_dedup import drop_shared_lines
from trigon.llm.personal_data import scan_personal_data
from trigon.llm.ranked_search import rank_documents
from trigon.llm.secret_scan import scan_secrets
from trigon.llm.sentencepiece_codec import encode_texts
from trigon.llm.simhash_dedup import near_duplicate_groups
from trigon.llm.source_mix import mix_sources
from trigon.llm.token_files import read_token_files, write_token_files
from trigon.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _notation(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _counted(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per kind, the digest of the spans of these kinds, and all spans."""

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [of(kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, _hex(_notation(base)).alias("base_sha256"), _notation(F.col("spans")).alias("spans"))


def sentencepiece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number and digest of its SentencePiece ids, and the digest of the decoded text."""
    coded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary(PIECE_MODEL))
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), _hex(F.col("decoded")).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its quality measures and whether it and its source pass the quality rules."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the secrets that its text gives away."""
    return _counted(scan_secrets(read_table(spark, data_dir, "documents")), ["assign", "access", "hex"])


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to token files and returns, from the files, each document's place and checksum."""
    docs = read_table(spark, data_dir, "documents")
    parts = write_token_files(docs, new_work_dir(spark, "token-files"), vocabulary(WORD_TOKENIZER))
    return read_token_files(parts).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the personal data in its text."""
    return _counted(scan_personal_data(read_table(spark, data_dir, "documents")), ["email", "ip", "card", "phone"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its predicted language; a fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    tagger = train_tagger(docs.filter(~held_out))
    return identify_languages(docs, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and its group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages of benchmark items, and of which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _hex(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many lines it loses because many documents share them, and the digest of the rest."""
    kept = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _hex(F.col("kept_text")).alias("kept_sha256"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item the fifty documents that match its terms best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how often a mix takes its words in which sources, by name, weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, data_dir, "documents")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # over a row per source
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), number % len(SOURCE_WEIGHTS))
    mix = mix_sources(docs, docs.select("source").distinct().select("source", weight.alias("weight")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", F.get("places", F.lit(0))["slot"].alias("first_slot"))
