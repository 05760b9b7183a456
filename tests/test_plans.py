"""Physical plan checks that ensure the jobs scale to large datasets."""

import random
import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, rand, spark_partition_id, when

from quotemill.jobs import bars, prices, service
from quotemill.operators.bars import candles, price_bars
from quotemill.operators.joins import skew_join
from quotemill.operators.listings import listed_quotes
from quotemill.operators.messages import good_quotes
from quotemill.operators.slicing import MIN_SLICE_ROWS_KEY
from quotemill.plans import charts, market
from quotemill.plans import service as service_queries
from quotemill.session import (
    SHUFFLE_PARTITIONS_KEY,
    ROWS_PER_TASK_KEY,
    temporary_settings,
)
from quotemill.sources import tables
from quotemill.sources.datasets import BAR_LOG, PRICE_TICKS, QUOTE_MESSAGES, QUOTE_PAGES
from quotemill.sources.store import BarStore
from quotemill.streaming import consumer
from quotemill.timeframes import FIXED_TIMEFRAMES
from tests.odd_data import NOW
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_parquet_file,
    create_df,
    get_plan_operators,
    get_query_plan,
)


def get_scan_detail(df, field_name):
    (detail,) = re.findall(rf"^{field_name}: (.*)", get_query_plan(df), re.MULTILINE)
    return detail


def test_page_and_message_parsing_uses_no_shuffle_or_python_udf(spark, odd_dir):
    for df in (
        listed_quotes(QUOTE_PAGES.load(spark, odd_dir)),
        good_quotes(QUOTE_MESSAGES.load(spark, odd_dir)),
    ):
        assert set(get_plan_operators(df)) <= {
            "Scan",
            "ColumnarToRow",
            "Project",
            "Generate",
            "Filter",
        }


def test_parsing_multi_megabyte_file_does_not_shuffle(spark, tmp_path):
    random_bytes = random.Random(1).randbytes(3 << 20)
    page = (1, "/", random_bytes.hex(), timestamp_at(0))
    message = (1, timestamp_at(0), random_bytes)
    for dataset, parse, row in (
        (QUOTE_PAGES, listed_quotes, page),
        (QUOTE_MESSAGES, good_quotes, message),
    ):
        append_parquet_file(tmp_path / dataset.name, dataset, [row])
        (file,) = (tmp_path / dataset.name).iterdir()
        assert "Exchange" not in get_plan_operators(
            parse(dataset.read(spark, str(file)))
        )


def test_quote_filters_do_not_reparse_json(spark, odd_dir):
    conditions = re.findall(
        r"^Condition : .*",
        get_query_plan(good_quotes(QUOTE_MESSAGES.load(spark, odd_dir))),
        re.MULTILINE,
    )
    assert conditions and not any("from_json" in condition for condition in conditions)


def test_price_bars_use_one_column_pruned_scan_and_two_shuffles(spark, odd_dir):
    result = price_bars(PRICE_TICKS.load(spark, odd_dir))
    assert get_plan_operators(result).count("Exchange") == 2
    assert (
        get_scan_detail(result, "ReadSchema")
        == "struct<symbol:string,ts:timestamp,price:double>"
    )


def make_hourly_ticks(count):
    return [
        (
            tick_id,
            f"asset {tick_id // 4}",
            timestamp_at(3600 * (tick_id % 4)),
            1.0 + tick_id,
        )
        for tick_id in range(count)
    ]


@pytest.mark.parametrize(
    ("summarise", "bars_per_tick"), [(price_bars, 6.5), (candles, 1.5)]
)
def test_partition_size_stays_bounded_as_tick_count_grows(
    spark, summarise, bars_per_tick
):
    for tick_count in (2000, 8000):
        with temporary_settings(spark, {ROWS_PER_TASK_KEY: "200"}):
            result = summarise(
                create_df(spark, PRICE_TICKS, make_hourly_ticks(tick_count))
            )
            partition_sizes = [
                row["count"]
                for row in result.groupBy(spark_partition_id()).count().collect()
            ]
        assert sum(partition_sizes) == tick_count * bars_per_tick
        assert max(partition_sizes) < 2 * 200 * bars_per_tick


def test_backfill_scales_shuffle_partitions_and_preserves_session_config(
    spark, tmp_path
):
    ticks_path = append_parquet_file(
        tmp_path / "ticks", PRICE_TICKS, make_hourly_ticks(4000)
    )
    settings = {
        ROWS_PER_TASK_KEY: "200",
        SHUFFLE_PARTITIONS_KEY: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        stored_df = bars.backfill(spark, ticks_path, str(tmp_path / "store"))
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2"
    assert len(stored_df.inputFiles()) >= 20
    assert_same_rows(
        stored_df, price_bars(PRICE_TICKS.read(spark, ticks_path)).drop("price_sum")
    )


def test_symbol_history_pushes_filters_down_to_bar_log_scan(spark, odd_dir):
    result = service_queries.symbol_price_history(spark, odd_dir)
    for condition in (
        "EqualTo(symbol,zorvanite)",
        "EqualTo(timeframe,1d)",
        "GreaterThanOrEqual(time_window.start_ts",
    ):
        assert condition in get_scan_detail(result, "PushedFilters")


def test_symbol_history_from_bar_store_does_not_shuffle(spark, odd_dir, tmp_path):
    bars.compact_log(spark, BAR_LOG.path(odd_dir), str(tmp_path))
    operators = get_plan_operators(
        service.history(spark, str(tmp_path), "unused", "Zorvanite", "1h", NOW)
    )
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    ("job", "dataset"), [(bars.backfill, PRICE_TICKS), (bars.compact_log, BAR_LOG)]
)
def test_bar_files_are_sorted_by_window_start(spark, odd_dir, tmp_path, job, dataset):
    files = job(spark, dataset.path(odd_dir), str(tmp_path)).inputFiles()
    starts_by_file = [
        pq.ParquetFile(file.removeprefix("file://")).read()["window_start"].to_pylist()
        for file in files
    ]
    assert files and starts_by_file == [sorted(starts) for starts in starts_by_file]


def test_bar_file_time_ranges_do_not_overlap_even_after_compaction(
    spark, odd_dir, tmp_path, monkeypatch
):
    def assert_no_time_overlap(folder):
        starts_by_file = [
            pq.ParquetFile(file).read()["window_start"].to_pylist()
            for file in folder.glob("*.parquet")
        ]
        assert len(starts_by_file) > 1 and all(
            max(previous) <= min(current)
            for previous, current in pairwise(sorted(starts_by_file))
        )

    monkeypatch.setattr(tables, "MERGE_WIDTH", 2)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        bars.backfill(spark, PRICE_TICKS.path(odd_dir), str(tmp_path))
        table = BarStore(spark, str(tmp_path)).tables[FIXED_TIMEFRAMES[0].name]
        for _ in range(2):
            table.add(table.read().repartition(4))
    assert list(table.version.folders.values()) == [0, 2]
    for path in table.paths:
        assert_no_time_overlap(tmp_path / path)


@pytest.mark.parametrize("timeframe", ["1m", "1y"])
def test_calendar_history_pushes_symbol_filter_down_to_price_table_scan(
    spark, odd_dir, tmp_path, timeframe
):
    ingested_path, deduped_path, work_dir = (
        str(tmp_path / name) for name in ("consumed", "cleaned", "other")
    )
    consumer.store_prices(
        spark, QUOTE_MESSAGES.path(odd_dir), ingested_path, f"{work_dir}/checkpoint"
    )
    prices.dedupe(
        spark, PRICE_TICKS.path(odd_dir), deduped_path, f"{work_dir}/quarantine"
    )
    for table_path in (ingested_path, deduped_path):
        history_df = service.history(
            spark, "unused", table_path, "Zorvanite", timeframe, NOW
        )
        assert "EqualTo(symbol_key,zorvanite)" in get_scan_detail(
            history_df, "PushedFilters"
        )


def test_month_history_prunes_partitions(spark, odd_dir, tmp_path):
    deduped_path = str(tmp_path / "cleaned")
    prices.dedupe(
        spark, PRICE_TICKS.path(odd_dir), deduped_path, str(tmp_path / "quarantine")
    )
    partition_filters = get_scan_detail(
        service.history(spark, "unused", deduped_path, "Zorvanite", "1m", NOW),
        "PartitionFilters",
    )
    assert ">= 2024-02-01" in partition_filters and "<= 2024-04-01" in partition_filters


@pytest.mark.parametrize("query", [charts.trailing_day_statistics, market.cross_rates])
def test_running_aggregate_uses_plain_window_without_skewed_keys(spark, odd_dir, query):
    with temporary_settings(spark, {MIN_SLICE_ROWS_KEY: "1000000"}):
        operators = get_plan_operators(query(spark, odd_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_top_movers_apply_window_group_limit_before_shuffle(spark, odd_dir):
    assert (
        get_plan_operators(market.top_daily_movers(spark, odd_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_skew_join_splits_hot_key_when_joined_with_own_aggregate(spark):
    skewed_df = spark.range(200_000).select(
        when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key"), rand(1)
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100kb",
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in get_query_plan(joined_df)
