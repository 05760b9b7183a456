"""Bars and candles: prices aggregated per symbol and window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_seconds,
    when,
    window,
)

from quotemill.functions.time import (
    add_seconds,
    time_sort_key,
    timeframe_name,
    window_index,
    window_start,
)
from quotemill.operators.prices import valid_ticks, mean_price
from quotemill.operators.watermarks import window_bounds, with_shifted_watermark
from quotemill.session import target_task_count
from quotemill.timeframes import (
    COARSE_TIMEFRAMES,
    FIXED_TIMEFRAMES,
    HOUR,
    FixedTimeframe,
)

BAR_KEY = ("timeframe", "symbol", "window_start")
BAR_COLUMNS = (*BAR_KEY, "window_end", "avg_price")


def _group_by_all_timeframes(
    base_aggregates: DataFrame, timeframes: Sequence[FixedTimeframe], expected_rows: int
) -> GroupedData:
    """Group the shortest timeframe's aggregates into the windows of every timeframe.

    Windows nest, so one shuffle by the longest window serves every timeframe. Each symbol has at
    most 60,480 ten-second aggregates per week, regardless of the tick count.

    A task holds all of its bars in memory, several per input row. Spark would size partitions by the compressed
    input alone, so the partition count is derived from `expected_rows` instead.
    """
    return (
        base_aggregates.withColumn(
            "_outer", window_index("window_start", max(t.seconds for t in timeframes))
        )
        .repartition(
            target_task_count(base_aggregates.sparkSession, expected_rows),
            "symbol",
            "_outer",
        )
        .withColumn("seconds", explode(lit([t.seconds for t in timeframes])))
        .withColumn("window_start", window_start("window_start", col("seconds")))
        .groupBy("seconds", "symbol", "window_start", "_outer")
    )


def _group_by_shortest_timeframe(
    prices: DataFrame, timeframes: Sequence[FixedTimeframe], *extra_keys: Column
) -> GroupedData:
    start = window_start("ts", min(t.seconds for t in timeframes))
    return prices.filter(col("ts").isNotNull()).groupBy(
        "symbol", start.alias("window_start"), *extra_keys
    )


def price_totals(
    prices: DataFrame, timeframes: Sequence[FixedTimeframe], *extra_keys: Column
) -> DataFrame:
    """Compute `price_sum` and `price_count` per symbol and window of the shortest timeframe."""
    totals = F.sum("price").alias("price_sum"), count("price").alias("price_count")
    return _group_by_shortest_timeframe(prices, timeframes, *extra_keys).agg(*totals)


def roll_up(
    totals: DataFrame,
    timeframes: Sequence[FixedTimeframe],
    expected_rows: int | None = None,
) -> DataFrame:
    """Roll up `price_totals` into bars for all `timeframes`, keeping sums and counts for incremental merges.

    Triggers a count of `totals` unless `expected_rows` is given. The row count only affects partitioning.
    """
    return (
        _group_by_all_timeframes(
            totals,
            timeframes,
            totals.count() if expected_rows is None else expected_rows,
        )
        .agg(
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_count").alias("price_count"),
        )
        .select(
            timeframe_name(),
            "symbol",
            "window_start",
            add_seconds("window_start", col("seconds")).alias("window_end"),
            mean_price().alias("avg_price"),
            "price_count",
            "price_sum",
        )
    )


def price_bars(
    prices: DataFrame,
    timeframes: Sequence[FixedTimeframe] = FIXED_TIMEFRAMES,
    expected_rows: int | None = None,
) -> DataFrame:
    """Build bars for all `timeframes` from one scan of `symbol`, `ts` and `price`.

    Null timestamps are dropped, null symbols form their own group, null prices are ignored and NaN propagates.
    Triggers a count of `prices` unless `expected_rows` is given. The row count only affects partitioning.
    """
    row_count = prices.count() if expected_rows is None else expected_rows
    return roll_up(price_totals(prices, timeframes), timeframes, row_count)


def streaming_bars(prices: DataFrame, timeframe: FixedTimeframe) -> DataFrame:
    """Aggregate a price stream into bars for one timeframe, with a watermark delay of one window."""
    return (
        with_shifted_watermark(prices, timeframe.interval)
        .groupBy("symbol", window("ts", timeframe.interval))
        .agg(avg("price").alias("avg_price"))
        .select(
            lit(timeframe.name).alias("timeframe"),
            "symbol",
            *window_bounds(),
            "avg_price",
        )
    )


def merge_incremental_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars merged with existing bars of the same key; `loads` counts contributing loads."""
    sums = [F.sum(name).alias(name) for name in ("price_count", "price_sum", "loads")]
    return (
        incoming.withColumns({"loads": lit(1), "touched": lit(True)})
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*BAR_KEY, "window_end")
        .agg(bool_or("touched").alias("touched"), *sums)
        .filter("touched")
        .withColumn("avg_price", mean_price())
        .select(*existing.columns)
    )


def classify_upsert_actions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the result of upserting `incoming`, with an `action` per bar: `updated`, `inserted` or `kept`."""
    join_condition = [
        col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in BAR_KEY
    ]
    in_existing = col("old.timeframe").isNotNull()
    in_incoming = col("new.timeframe").isNotNull()
    merged_cols = [
        when(in_incoming, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        for name in BAR_COLUMNS
    ]
    action = (
        when(~in_incoming, "kept").when(in_existing, "updated").otherwise("inserted")
    )
    return (
        existing.alias("old")
        .join(incoming.alias("new"), join_condition, "full")
        .select(*merged_cols, action.alias("action"))
    )


def ohlc_aggregates(tie_breaker: str) -> list[Column]:
    """Return `open`, `high`, `low` and `close` aggregate expressions, ordering by `ts` and then `tie_breaker`."""
    sort_key = time_sort_key(tie_breaker)
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
    ]


def candles(
    ticks: DataFrame, timeframes: Sequence[FixedTimeframe] = COARSE_TIMEFRAMES
) -> DataFrame:
    """Build OHLC candles from the valid ticks in each window of `timeframes`."""
    base_candles = _group_by_shortest_timeframe(valid_ticks(ticks), timeframes).agg(
        *ohlc_aggregates("tick_id"), count("*").alias("ticks")
    )
    return (
        _group_by_all_timeframes(
            base_candles.withColumn("place", col("window_start")),
            timeframes,
            ticks.count(),
        )
        .agg(
            min_by("open", "place").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "place").alias("close"),
            F.sum("ticks").alias("ticks"),
        )
        .select(
            timeframe_name(),
            "symbol",
            "window_start",
            "open",
            "high",
            "low",
            "close",
            "ticks",
        )
    )


def forward_fill_hourly_prices(ticks: DataFrame, max_fill_hours: int = 24) -> DataFrame:
    """Compute hourly mean prices per symbol, forward-filling up to `max_fill_hours` between observations."""
    hour = window_index("ts", HOUR).alias("hour")
    observed = (
        valid_ticks(ticks).groupBy("symbol", hour).agg(avg("price").alias("avg_price"))
    )
    gap_hours = (
        lead("hour").over(Window.partitionBy("symbol").orderBy("hour"))
        - col("hour")
        - 1
    )
    return (
        observed.withColumn(
            "reach", least(coalesce(gap_hours, lit(0)), lit(max_fill_hours)).cast("int")
        )
        .withColumn("hours_carried", explode(sequence(lit(0), "reach")))
        .withColumn(
            "hour_start", timestamp_seconds((col("hour") + col("hours_carried")) * HOUR)
        )
        .select("symbol", "hour_start", "avg_price", "hours_carried")
    )
