"""Test skewed-key slicing, and check running aggregates and as-of lookups against plain Python references."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when

from quotemill.operators.ordering import (
    FrameBounds,
    as_of_aggregate,
    greatest,
    least,
    with_running_aggregates,
    total,
)
from quotemill.operators.slicing import MIN_SLICE_ROWS_KEY, with_slices
from quotemill.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from tests.support import assert_same_rows, group_by_key, get_query_plan

SCHEMA = "key string, at bigint, id bigint, value bigint"
ROW_COUNT = 300_000


@pytest.fixture(params=["1", "1000000"], ids=["cut", "whole"])
def cut_or_whole(spark, request):
    with temporary_settings(spark, {MIN_SLICE_ROWS_KEY: request.param}):
        yield


def random_rows(seed, count):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["", None, None, "rare"]
    positions = [7] * 20 + [*range(-10, 10), -(2**63), 2**63 - 1]
    return [
        (
            rng.choice(keys),
            rng.choice(positions),
            row_id,
            rng.choice([None, rng.randint(-99, 99)]),
        )
        for row_id in rng.sample(range(-(2**61), 2**61), count)
    ]


def aggregate_non_null(agg_func, values):
    non_null = [value for value in values if value is not None]
    return agg_func(non_null) if non_null else None


def test_running_aggregates(spark, cut_or_whole):
    rows, expected = random_rows(1, 900), []
    for series in group_by_key(
        (row[0], row) for row in sorted(rows, key=lambda row: row[1:3])
    ).values():
        values = [row[3] for row in series]
        for n, row in enumerate(series):
            expected.append(
                (
                    *row,
                    aggregate_non_null(sum, values[: n + 1]),
                    aggregate_non_null(max, values[:n]),
                    aggregate_non_null(min, values[n + 1 :]),
                )
            )
    value = col("value")
    aggregates = {
        "so_far": total(value),
        "before": greatest(value, FrameBounds.BEFORE),
        "after": least(value, FrameBounds.AFTER),
    }
    assert_same_rows(
        with_running_aggregates(
            spark.createDataFrame(rows, SCHEMA), ["key"], ["at", "id"], **aggregates
        ),
        expected,
    )


def test_as_of_aggregates_facts_up_to_and_after_each_probe(spark, cut_or_whole):
    probes = random_rows(2, 300) + [("unknown", 0, 0, 0)]
    facts = random_rows(3, 600)
    expected = [
        (
            *probe,
            aggregate_non_null(
                sum,
                [
                    value
                    for key, at, _, value in facts
                    if key == probe[0] and at <= probe[1]
                ],
            ),
            aggregate_non_null(
                sum,
                [
                    value
                    for key, at, _, value in facts
                    if key == probe[0] and at > probe[1]
                ],
            ),
        )
        for probe in probes
    ]
    probes_df = spark.createDataFrame(probes, SCHEMA)
    facts_df = spark.createDataFrame(facts, SCHEMA)
    order_col = col("at")
    sums = {
        "up_to": total(col("value")),
        "beyond": total(col("value"), FrameBounds.AFTER),
    }
    assert_same_rows(
        as_of_aggregate(probes_df, order_col, facts_df, order_col, ["key"], **sums),
        expected,
    )


def make_skewed_ticks(spark, hot_micros):
    is_hot = col("id") % 3 == 0
    return spark.range(ROW_COUNT).select(
        "id",
        when(is_hot, "hot")
        .otherwise((col("id") % 1000).cast("string"))
        .alias("symbol"),
        timestamp_micros(
            when(is_hot, expr(hot_micros)).otherwise(col("id") * 10**8)
        ).alias("ts"),
    )


@pytest.mark.parametrize(
    "hot_micros", ["id * 100000000", "id", "0"], ids=["spread", "burst", "one instant"]
)
@pytest.mark.parametrize("partitions", [8, 200])
def test_hot_key_is_split_into_balanced_slices(spark, hot_micros, partitions):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(partitions)}):
        sliced_df = with_slices(
            make_skewed_ticks(spark, hot_micros), ["symbol"], ["ts", "id"]
        )
    slice_sizes = sliced_df.groupBy("symbol", "slice", "is_cut").count().collect()
    assert max(row["count"] for row in slice_sizes) < ROW_COUNT / partitions
    assert sum(row.is_cut for row in slice_sizes) <= 8 * partitions


def test_query_plan_stays_small_with_thousands_of_slices(spark):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_KEY: "2000"}):
        numbered_df = with_running_aggregates(
            make_skewed_ticks(spark, "id"), [], ["ts", "id"], number=total(lit(1))
        )
        assert len(get_query_plan(numbered_df)) < 100_000


def test_only_hot_keys_are_split(spark):
    sliced_df = with_slices(make_skewed_ticks(spark, "id"), ["symbol"], ["ts", "id"])
    assert_same_rows(
        sliced_df.filter("is_cut OR slice > 0").select("symbol").distinct(), [("hot",)]
    )
