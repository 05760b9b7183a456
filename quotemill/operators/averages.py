"""Time-weighted, volume-weighted and rolling average prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from quotemill.functions.numbers import is_positive
from quotemill.functions.time import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    utc_day,
    window_index,
    window_start,
)
from quotemill.operators.ordering import (
    FrameBounds,
    greatest,
    least,
    with_running_aggregates,
    total,
)
from quotemill.operators.prices import TICK_ORDER, valid_ticks
from quotemill.timeframes import DAY


def daily_twap(ticks: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) per symbol.

    A price is valid until the symbol's next tick, capped at one day, so it spans at most two calendar days.
    When ticks share a timestamp, all but the last have zero weight.
    """

    def day_segment(start: Column, end: Column) -> Column:
        return struct(
            utc_day(start).alias("day"), micros_between(start, end).alias("held")
        )

    ts = col("ts")
    price = col("price")
    duration = col("held")
    valid_to = F.least(coalesce("next_ts", ts), add_seconds(ts, DAY))
    next_midnight = add_seconds(window_start(ts, DAY), DAY)
    return (
        with_running_aggregates(
            valid_ticks(ticks),
            ["symbol"],
            TICK_ORDER,
            next_ts=least(ts, FrameBounds.AFTER),
        )
        .select(
            "symbol",
            "price",
            inline(
                array(
                    day_segment(ts, F.least(valid_to, next_midnight)),
                    day_segment(next_midnight, valid_to),
                )
            ),
        )
        .filter(duration > 0)
        .groupBy("symbol", "day")
        .agg(
            (F.sum(duration) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(price * duration) / F.sum(duration)).alias("twap"),
        )
    )


def daily_vwap(quotes: DataFrame) -> DataFrame:
    """Compute daily simple and volume-weighted average prices per symbol, using the last message per timestamp."""
    weight = when(is_positive("volume"), col("volume"))
    return (
        quotes.groupBy("symbol", "ts")
        .agg(
            max_by("price", "message_id").alias("price"),
            max_by("volume", "message_id").alias("volume"),
        )
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("quotes"),
            avg("price").alias("avg_price"),
            (F.sum(col("price") * weight) / F.sum(weight)).alias("weighted_price"),
        )
    )


def rolling_price_stats(ticks: DataFrame, seconds: int = DAY) -> DataFrame:
    """Compute the count, mean, high and low of valid ticks over the trailing `seconds`, per symbol and timestamp.

    A sliding frame would re-aggregate the whole window for every row. Instead, the window is split into the
    current period so far and the remainder of the previous period. Each tick is duplicated one period later,
    so both parts are running aggregates: one over preceding ticks, one over following shifted copies. The cost
    per tick is constant, and nothing is subtracted, so an outlier leaves no residual rounding error.
    """
    is_original = col("is_tick")
    price = col("price")
    metrics = {
        "ticks": (total, lit(1)),
        "sum": (total, price),
        "high": (greatest, price),
        "low": (least, price),
    }
    current_aggs = {
        name: agg_fn(when(is_original, value))
        for name, (agg_fn, value) in metrics.items()
    }
    shifted_aggs = {
        f"echoed_{name}": agg_fn(when(~is_original, value), FrameBounds.AFTER)
        for name, (agg_fn, value) in metrics.items()
    }
    with_shifted_ticks = (
        valid_ticks(ticks)
        .withColumn("is_tick", explode(lit([True, False])))
        .withColumn(
            "ts", when(is_original, col("ts")).otherwise(add_seconds("ts", seconds))
        )
        .withColumn("period", window_index("ts", seconds))
    )
    next_ts = least(when(is_original, col("ts")), FrameBounds.AFTER)
    return (
        with_running_aggregates(
            with_shifted_ticks,
            ["period", "symbol"],
            ["ts", "is_tick", "tick_id"],
            next_ts=next_ts,
            **shifted_aggs,
            **current_aggs,
        )
        .filter(is_original & ~col("ts").eqNullSafe(col("next_ts")))
        .withColumns(
            {
                name: agg.combine(col(name), col(f"echoed_{name}"))
                for name, agg in current_aggs.items()
            }
        )
        .select(
            "symbol",
            "ts",
            "ticks",
            (col("sum") / col("ticks")).alias("avg_price"),
            "high",
            "low",
        )
    )
