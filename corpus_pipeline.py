"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Between stages, documents are stored as
Parquet in the session's shared folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.llm import jobs, mixing, near_duplicates, packing, quality_rules_model, secret_scan
from vigilant.llm.storage import stored


def beside(docs: DataFrame, added: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage that adds columns, while the documents' own columns of these names go by others."""
    names = {c: f"_own_{c}" if c in added else c for c in docs.columns}
    return stage(docs.withColumnsRenamed(names)).select(*[F.col(name).alias(c) for c, name in names.items()])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a rule model, learned from the labelled ones, scores as bad."""
    model = quality_rules_model.fit(docs, jobs.table(spark, sf_dir, "labels"))
    numbered = docs.withColumn("_row", F.struct(*docs.columns))
    return (quality_rules_model.score(numbered.select("_row", "text"), model)
            .where(F.col("score") >= jobs.GOOD).select("_row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in the place of secrets; all documents stay."""
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    return beside(docs, ("spans",), lambda docs: secret_scan.redact(secret_scan.scan(docs, ratios)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources meet their target weights."""
    return beside(docs, mixing.ADDED, lambda docs: mixing.repeat_documents(mixing.mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
