"""Test that sketch-based estimates stay within their error bounds."""

from datetime import timedelta

from pyspark.sql.functions import col, lit, timestamp_seconds

from quotemill.operators.sketches import monthly_price_bands
from quotemill.plans import quality, stores, topic
from quotemill.plans.catalog import sql_definition
from quotemill.sources.datasets import PRICE_TICKS, QUOTE_MESSAGES
from quotemill.timeframes import FIXED_TIMEFRAMES
from tests.brute_force import good_ticks
from tests.support import (
    floor_timestamp,
    group_by_key,
    collect_rows,
    run_sql,
    read_dataset_rows,
)


def assert_quantiles(values, estimates, probabilities, rank_error):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (
            probability + rank_error
        ) * len(values)
        assert sum(value <= estimate for value in values) >= (
            probability - rank_error
        ) * len(values)


def test_price_quantiles(spark, data_dir):
    monthly_prices = group_by_key(
        ((symbol, f"{ts:%Y-%m}"), price)
        for _, symbol, ts, price in good_ticks(data_dir)
    )
    rows = collect_rows(quality.approx_price_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(prices)) for key, prices in monthly_prices.items()
    )
    for symbol, month, _, *estimates in rows:
        assert_quantiles(
            monthly_prices[symbol, month], estimates, (0.05, 0.5, 0.95), 0.01
        )


def test_price_quantiles_for_symbol_with_many_ticks(spark):
    num_ticks = 300_007
    price = (col("id") * 7919 % num_ticks + 1).cast("double").alias("price")
    ts = timestamp_seconds("id").alias("ts")
    ticks_df = spark.range(num_ticks, numPartitions=16).select(
        lit("a").alias("symbol"), ts, price
    )
    ((_, _, _, *estimates),) = collect_rows(monthly_price_bands(ticks_df))
    assert_quantiles(
        range(1, num_ticks + 1),
        [int(estimate) for estimate in estimates],
        (0.05, 0.5, 0.95),
        0.01,
    )


def test_delivery_lag(spark, data_dir):
    received_at = {
        message_id: time
        for message_id, time, _ in read_dataset_rows(data_dir, QUOTE_MESSAGES)
    }
    event_times = collect_rows(
        run_sql(data_dir, sql_definition(topic.parse_quote_messages)).select(
            ["message_id", "ts"]
        )
    )
    lags_by_day = group_by_key(
        (received_at[m].date(), (received_at[m] - ts) // timedelta(milliseconds=1))
        for m, ts in event_times
        if ts
    )
    rows = collect_rows(topic.approx_delivery_lag(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (day, len(lags), max(lags)) for day, lags in lags_by_day.items()
    )
    for day, _, _, *estimates in rows:
        assert_quantiles(lags_by_day[day], estimates, (0.5, 0.95, 0.99), 0.002)


def test_bar_counts(spark, data_dir):
    ticks = [
        (s.lower(), ts)
        for _, s, ts, _ in read_dataset_rows(data_dir, PRICE_TICKS)
        if s is not None and ts is not None
    ]
    ticks_by_period = {
        "all": ticks,
        **group_by_key((f"{ts:%Y-%m}", (symbol, ts)) for symbol, ts in ticks),
    }
    window_seconds = {
        timeframe.name: timeframe.seconds for timeframe in FIXED_TIMEFRAMES
    }
    rows = collect_rows(stores.approx_bar_counts(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (name, period) for name in window_seconds for period in ticks_by_period
    )
    for timeframe, period, tick_count, symbol_count, bar_count in rows:
        assert tick_count == len(ticks_by_period[period])
        windows = {
            (symbol, floor_timestamp(ts, window_seconds[timeframe]))
            for symbol, ts in ticks_by_period[period]
        }
        for estimate, exact_count in (
            (symbol_count, len({symbol for symbol, _ in windows})),
            (bar_count, len(windows)),
        ):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
