"""Test exact deduplication against reference SQL and hand-computed results."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex, when

from quotemill.llm import queries
from quotemill.llm.exact_dedup import (
    MAX_WORDS,
    drop_duplicates,
    mark_duplicates,
    split_duplicate_candidates,
)
from tests.llm.support import (
    assert_no_python_operators,
    collect_sorted,
    make_documents,
    random_text,
    sha256,
)

LONG_TEXT = "é " + random_text(1, 100_000)
ROWS = [
    (None, "Copy"),
    (1, None),
    (2, ""),
    (3, "copy"),
    (4, "COPY"),
    (4, "COPY"),
    (5, "copy "),
    (6, "Éa"),
    (7, "éA"),
]
ROWS += [
    (8, "ÉA"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "."),
    (11, "é" + LONG_TEXT[1:].upper()),
]


@pytest.mark.parametrize("max_words", [1, MAX_WORDS])
def test_deduplicates_edge_cases_regardless_of_filter_size(spark, max_words):
    docs = make_documents(spark, ROWS)
    keep_ids = [4, 2, 2, 4, 4, 4, 5, 8, 7, 8, 11, 10, 11]
    assert collect_sorted(mark_duplicates(docs, max_words)) == [
        (
            doc_id,
            keep_id,
            keep_ids.count(keep_id),
            doc_id == keep_id,
            sha256((text or "").encode().lower()),
        )
        for (doc_id, text), keep_id in zip(ROWS, keep_ids)
    ]
    expected = [
        row for row in collect_sorted(docs.distinct()) if row.doc_id in keep_ids
    ]
    assert collect_sorted(drop_duplicates(docs, max_words)) == expected


def test_deduplication_handles_null_ids_and_empty_table(spark):
    null_id_docs = make_documents(spark, [(None, "a"), (None, "a")])
    assert [row.kept for row in mark_duplicates(null_id_docs).collect()] == [True, True]
    assert [row.text for row in drop_duplicates(null_id_docs).collect()] == ["a"]
    assert (
        mark_duplicates(make_documents(spark, [])).collect()
        == drop_duplicates(make_documents(spark, [])).collect()
        == []
    )


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    key = (
        when(col("id") < 10_000, 0)
        .when(col("id") < 11_000, col("id") % 500)
        .otherwise(col("id"))
    )
    df = spark.range(31_000).select(
        "id", unhex(sha2(key.cast("string"), 256)).alias("digest")
    )
    unique_df, candidates_df = split_duplicate_candidates(df)
    assert unique_df.agg(F.min("id")).first()[0] >= 11_000
    assert 31_000 - unique_df.count() == candidates_df.count() < 11_300


def test_exact_copies(spark, sample_dir, written):
    result = queries.exact_copies(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        assert collect_sorted(result) == sorted(
            connection.sql(queries.EXACT_DEDUP_SQL).fetchall()
        )
    assert_no_python_operators(*written, result)
