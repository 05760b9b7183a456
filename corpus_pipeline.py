"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All but the last only
filter rows and preserve the input schema. The first stage drops null texts and texts without letters, and the
second drops duplicate rows. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from quotemill.llm import bpe, decontamination, exact_dedup, language_id, near_dedup
from quotemill.llm.corpus import (
    load,
    configure_arrow_batch_size,
    checkpoint_and_clean_up,
)
from quotemill.llm.vocabulary import Vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents not mainly in a known language."""
    configure_arrow_batch_size(spark)
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (80% overlap of five-word shingles) and keep the smallest id in each cluster."""
    configure_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark dataset in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, decontamination.find_contamination(docs, load(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and the SHA-256 of the decoded text."""
    configure_arrow_batch_size(spark)
    return bpe.encode_and_decode(docs, Vocabulary.load()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
