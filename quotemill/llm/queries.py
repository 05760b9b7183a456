"""Named corpus queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from quotemill.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    near_dedup,
    pii,
    warc,
)
from quotemill.llm.corpus import in_fold, load
from quotemill.llm.pii_examples import generate_synthetic_examples
from quotemill.llm.pii_formats import KINDS
from quotemill.llm.substring_dedup import remove_repeats
from quotemill.llm.vocabulary import Vocabulary
from quotemill.sources.scratch import scratch_folder

# DuckDB equivalent of `exact_copies`, run against a `documents` view.
EXACT_DEDUP_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       digest AS text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY digest)
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        load(spark, data_dir, "documents"), Vocabulary.load()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document removal counts and a digest of the rest."""
    return remove_repeats(load(spark, data_dir, "documents"), least_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strict PII matches, plus all spans to redact."""

    def serialize_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_strict_matches(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.detect_pii(
        load(spark, data_dir, "documents"),
        pii.train(generate_synthetic_examples(spark)),
    )
    digest = sha2(serialize_spans("certain"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_strict_matches, KINDS),
        digest,
        serialize_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and build a page index."""
    folder = scratch_folder(spark, "warc")
    warc.write_archives(load(spark, data_dir, "pages"), folder)
    return warc.build_page_index(warc.read_archives(spark, folder))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on 80% of the corpus."""
    held_out = in_fold(1, 5)
    scores = lm_scoring.score_texts(
        load(spark, data_dir, "documents"), trains=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.mark_duplicates(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = language_id.detect_language(language_id.train(docs.filter(~held_out)))
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").cast("long").alias("n_spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    docs = load(spark, data_dir, "documents")
    return decontamination.mark_contaminated(
        docs,
        decontamination.find_contamination(docs, load(spark, data_dir, "benchmark")),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates (85% shingle similarity)."""
    return near_dedup.mark_near_duplicates(
        load(spark, data_dir, "documents"), threshold=0.85
    )
