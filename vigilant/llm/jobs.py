"""One job per operator, each over its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.llm import (archives, katz, mixing, near_duplicates, packing, quality_ledger, quality_rules_model,
                          repeated_text, secret_scan, vector_codes, vector_search)
from vigilant.session import work_dir

#: Least quality score of documents that are good enough to train on.
GOOD = 0.7


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out tests."""
    return F.crc32(doc_id.cast("string")) % folds


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Package all pages as web archives and list the records that these hold."""
    folder = work_dir(spark, "archives")
    archives.write_archives(table(spark, sf_dir, "pages"), folder)
    return archives.page_records(archives.read_archives(spark, folder))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a rule model that learns from three quarters of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = quality_rules_model.fit(docs, labels.where(~held_out))
    return quality_rules_model.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents, with character models learned from a sample of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    return secret_scan.span_report(secret_scan.scan(docs, ratios))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of all documents and whether the current policy keeps them."""
    ledger = quality_ledger.build_ledger(table(spark, sf_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_ledger.fails("base").alias("base_failed"),
                         (~quality_ledger.fails("v1")).alias("kept"), "failed")


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), size=4, percent=85)


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes each document, with source weights 5, 2, 1 in turn and at most 3 epochs."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def pack_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    return packing.piece_checksums(packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file()))


def score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = katz.score(table(spark, sf_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", F.coalesce(held_out, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    return vector_search.top_k(table(spark, sf_dir, "embeddings"))


def remove_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents without the 100-byte strings that repeat earlier ones."""
    return repeated_text.removal_digests(repeated_text.remove_repeats(table(spark, sf_dir, "documents")))


def compress_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight-part codes of all embeddings and how much they lose."""
    return vector_codes.code_report(*vector_codes.encode(table(spark, sf_dir, "embeddings")))
