"""Test Bloom filter joins against unfiltered joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotemill.llm.bloom import MAX_WORDS, bloom_filter_join
from quotemill.llm.corpus import save_checkpoint, text_hash, exclude_documents
from quotemill.operators.joins import skew_join
from quotemill.session import temporary_settings
from tests.support import assert_same_rows


def count_shuffled_rows(plan, column):
    """Count the shuffle records written by an executed plan's exchanges whose schema includes `column`."""
    row_count = 0
    if plan.nodeName() == "Exchange" and column in plan.schema().fieldNames():
        row_count = plan.metrics().apply("shuffleRecordsWritten").value()
    children = plan.children()
    return row_count + sum(
        count_shuffled_rows(children.apply(n), column) for n in range(children.size())
    )


@pytest.mark.parametrize("max_words", [1, MAX_WORDS])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_bloom_filter_join_matches_unfiltered_join(spark, how, max_words):
    edge_cases = [
        (None, "a", -1),
        (None, None, -2),
        (7, "a", -3),
        (7, "a", -3),
        (7, None, -4),
    ]
    left_df = spark.createDataFrame(
        [*edge_cases, *((n, "a", n) for n in range(300))],
        "id int, part string, value int",
    )
    lookup_rows = [
        (None, "a", "no id"),
        (7, None, "no part"),
        (7, "a", "again"),
        (999, "a", "unused"),
    ]
    lookup_rows += [(n, "a", str(n)) for n in range(0, 300, 7)]
    lookup_df = spark.createDataFrame(lookup_rows, "id long, part string, found string")
    for right_df in (lookup_df, lookup_df.limit(0)):
        joined_df = bloom_filter_join(left_df, right_df, ["id", "part"], how, max_words)
        assert_same_rows(joined_df, skew_join(left_df, right_df, ["id", "part"], how))


def test_exclude_documents_shuffles_few_retained_rows(spark):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    excluded_df = save_checkpoint(
        docs.filter("doc_id < 1000").select("doc_id", text_hash())
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_settings):
        retained_df = exclude_documents(docs, excluded_df)
        assert sorted(row.doc_id for row in retained_df.collect()) == list(
            range(1000, 20_000)
        )
    assert (
        1000
        <= count_shuffled_rows(
            retained_df._jdf.queryExecution().executedPlan(), "document"
        )
        < 1300
    )
