"""Point-in-time price histories.

A fixed-timeframe history holds the ten latest bars that start within its lookback window, newest first. A
calendar-timeframe history holds the raw prices in its lookback window, averaged per month or year, oldest first.
Lookback windows end at `now` and are inclusive at both ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trunc,
    when,
)

from quotemill.functions.numbers import is_finite
from quotemill.functions.time import (
    date_label,
    in_timeframes,
    lookup_by_timeframe,
    add_seconds,
    utc_day,
    utc_month,
    format_utc_timestamp,
)
from quotemill.operators.prices import (
    matches_asset,
    mean_price,
    ticks_with_symbol_and_time,
    prices_between,
    prices_for_asset,
)
from quotemill.timeframes import (
    CALENDAR_TIMEFRAMES,
    FIXED_TIMEFRAMES,
    HISTORY_LENGTH,
    CalendarTimeframe,
    FixedTimeframe,
)

POINT_COLUMNS = ("symbol", "timeframe", "position", "label", "price")


def period_label(day: Column) -> Column:
    """Format `day` as a month or year label, depending on the row's calendar `timeframe`."""
    return date_label(
        day,
        lookup_by_timeframe({t.name: len(t.label_format) for t in CALENDAR_TIMEFRAMES}),
    )


def _prices_in_lookback(
    prices: DataFrame, timeframe: CalendarTimeframe, now: Column
) -> DataFrame:
    return ticks_with_symbol_and_time(
        prices_between(prices, add_seconds(now, -timeframe.look_back), now)
    )


def bars_in_lookback(
    bars: DataFrame,
    start: Column,
    end: Column,
    timeframes: Sequence[FixedTimeframe] = FIXED_TIMEFRAMES,
) -> DataFrame:
    """Filter to bars within the lookback window of any time from `start` through `end`."""
    lookback_filters = [
        (col("timeframe") == t.name)
        & col("window_start").between(add_seconds(start, -t.look_back), end)
        for t in timeframes
    ]
    return bars.filter(col("symbol").isNotNull() & reduce(or_, lookback_filters))


def symbol_bar_history(
    bars: DataFrame, symbol: str, timeframe: FixedTimeframe, now: Column
) -> DataFrame:
    """Return one symbol's history for a fixed timeframe, as `date` and `price`."""
    return (
        bars_in_lookback(bars, now, now, [timeframe])
        .filter(matches_asset(symbol))
        .orderBy(desc("window_start"))
        .limit(HISTORY_LENGTH)
        .select(
            format_utc_timestamp("window_start").alias("date"),
            col("avg_price").alias("price"),
        )
    )


def symbol_calendar_history(
    prices: DataFrame, symbol: str, timeframe: CalendarTimeframe, now: Column
) -> DataFrame:
    """Return one symbol's history for a calendar timeframe, as `day` and `price`."""
    return (
        _prices_in_lookback(prices_for_asset(prices, symbol), timeframe, now)
        .groupBy(trunc(utc_day("ts"), timeframe.unit).alias("period"))
        .agg(avg("price").alias("price"))
        .orderBy("period")
        .select(
            date_label(col("period"), len(timeframe.label_format)).alias("day"), "price"
        )
    )


def bar_histories(bars: DataFrame, now: Column) -> DataFrame:
    """Return the fixed-timeframe history points for every symbol."""
    newest_first = Window.partitionBy("timeframe", "symbol").orderBy(
        desc("window_start")
    )
    return (
        bars_in_lookback(bars, now, now)
        .withColumn("position", row_number().over(newest_first))
        .filter(col("position") <= HISTORY_LENGTH)
        .withColumns(
            {"label": format_utc_timestamp("window_start"), "price": col("avg_price")}
        )
        .select(*POINT_COLUMNS)
    )


def calendar_histories(prices: DataFrame, now: Column) -> DataFrame:
    """Return the monthly and yearly history points for every symbol, using one scan of the longest lookback."""
    longest_timeframe = max(
        CALENDAR_TIMEFRAMES, key=lambda timeframe: timeframe.look_back
    )
    lookback_flags = [
        (col("ts") >= add_seconds(now, -t.look_back)).alias(f"in_{t.name}")
        for t in CALENDAR_TIMEFRAMES
    ]
    monthly_totals = (
        _prices_in_lookback(prices, longest_timeframe, now)
        .groupBy("symbol", utc_month("ts").alias("month"), *lookback_flags)
        .agg(F.sum("price").alias("price_sum"), count("price").alias("price_count"))
    )
    timeframes = array_compact(
        array(*[when(col(f"in_{t.name}"), t.name) for t in CALENDAR_TIMEFRAMES])
    )
    oldest_first = Window.partitionBy("symbol", "timeframe").orderBy("label")
    return (
        monthly_totals.repartition("symbol")
        .withColumn("timeframe", explode(timeframes))
        .groupBy("symbol", "timeframe", period_label(col("month")).alias("label"))
        .agg(
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_count").alias("price_count"),
        )
        .withColumns(
            {"position": row_number().over(oldest_first), "price": mean_price()}
        )
        .select(*POINT_COLUMNS)
    )


def all_histories(bars: DataFrame, prices: DataFrame, now: Column) -> DataFrame:
    """Return the history points for every symbol across all ten timeframes."""
    return bar_histories(bars, now).unionByName(calendar_histories(prices, now))


def _point_struct(order_col: str) -> Column:
    """Build the struct for one response point. JSON has no NaN or infinity, so non-finite prices become null."""
    return struct(
        col(order_col).alias("order"),
        "label",
        when(is_finite("price"), col("price")).alias("price"),
    )


def _json_body(label_key: str) -> Column:
    objects = transform(
        "series",
        lambda p: struct(p["label"].alias(label_key), p["price"].alias("price")),
    )
    return to_json(objects, {"ignoreNullFields": "false"})


def history_to_json(
    history: DataFrame, timeframe: FixedTimeframe | CalendarTimeframe
) -> DataFrame:
    """Serialize `symbol_bar_history` or `symbol_calendar_history` output to one row with a JSON array as `body`."""
    series = sort_array(
        collect_list(_point_struct("label")),
        asc=isinstance(timeframe, CalendarTimeframe),
    )
    return (
        history.toDF("label", "price")
        .agg(series.alias("series"))
        .select(_json_body(history.columns[0]).alias("body"))
    )


def json_responses(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Build a JSON array for each distinct (`symbol`, `timeframe`) in `requests`, or `[]` if it has no points."""
    point = when(col("position").isNotNull(), _point_struct("position"))
    return (
        requests.select("symbol", "timeframe")
        .distinct()
        .join(points, ["symbol", "timeframe"], "left")
        .groupBy("symbol", "timeframe")
        .agg(sort_array(collect_list(point)).alias("series"))
        .select(
            "symbol",
            "timeframe",
            size("series").alias("points"),
            get("series", 0)["label"].alias("first_label"),
            when(in_timeframes(CALENDAR_TIMEFRAMES), _json_body("day"))
            .otherwise(_json_body("date"))
            .alias("body"),
        )
    )


def pivot_latest_bars(bars: DataFrame, now: Column) -> DataFrame:
    """Pivot to one row per symbol, taking each `avg_price_<timeframe>` from the latest bar started by `now`."""
    latest_prices = [
        max_by(
            "avg_price", when(col("timeframe") == t.name, col("window_start"))
        ).alias(f"avg_price_{t.name}")
        for t in FIXED_TIMEFRAMES
    ]
    return (
        bars.filter(col("symbol").isNotNull() & (col("window_start") <= now))
        .groupBy("symbol")
        .agg(*latest_prices)
    )
