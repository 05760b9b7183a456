"""Cleaning and repairing the raw price store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, lower, max_by, try_divide

from quotemill.functions.numbers import is_positive
from quotemill.functions.time import utc_day, utc_month
from quotemill.operators.ordering import time_bounds

# Ticks with the same timestamp are sorted in insertion order.
TICK_ORDER = ("ts", "tick_id")
# Raw price tables are partitioned by this column, the UTC month of `ts`.
PRICE_PARTITION = "ts_month"
# Each partition is sorted by this column, the lower-cased symbol, to enable Parquet data skipping.
PRICE_KEY = "symbol_key"
TOTAL_COLUMNS = ("ticks", "price_count", "price_sum")


def is_valid_tick() -> Column:
    """Check that a tick or quote has a symbol, a timestamp and a finite, positive price. Never null."""
    has_required_fields = (
        col("symbol").isNotNull() & col("ts").isNotNull() & col("price").isNotNull()
    )
    return has_required_fields & is_positive("price")


def matches_asset(asset_name: str) -> Column:
    """Check whether the already lower-cased `symbol` column matches `asset_name`, ignoring case."""
    return col("symbol") == lower(lit(asset_name))


def lowercase_symbols(df: DataFrame) -> DataFrame:
    """Normalise `symbol` to lower case, since asset names are case-insensitive."""
    return df.withColumn("symbol", lower("symbol"))


def ticks_with_symbol_and_time(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol and a timestamp, regardless of price, and lower-case their symbols."""
    return lowercase_symbols(
        ticks.filter(col("symbol").isNotNull() & col("ts").isNotNull())
    )


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, a timestamp and a valid price, and lower-case their symbols."""
    return lowercase_symbols(ticks.filter(is_valid_tick()))


def with_pruning_columns(prices: DataFrame) -> DataFrame:
    """Add the sort key and partition column needed to write to a raw price table."""
    return prices.withColumns(
        {PRICE_KEY: lower("symbol"), PRICE_PARTITION: utc_month("ts")}
    )


def prices_for_asset(prices: DataFrame, asset_name: str) -> DataFrame:
    """Filter prices to one asset, ignoring case. Uses data skipping on raw price tables."""
    key = col(PRICE_KEY) if PRICE_KEY in prices.columns else lower("symbol")
    return prices.filter(key == lower(lit(asset_name)))


def prices_between(prices: DataFrame, start: Column, end: Column) -> DataFrame:
    """Filter prices from `start` to `end` inclusive, with partition pruning if the table is partitioned."""
    if PRICE_PARTITION in prices.columns:
        prices = prices.filter(
            col(PRICE_PARTITION).between(utc_month(start), utc_month(end))
        )
    return prices.filter(col("ts").between(start, end))


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the last stored valid tick per symbol and timestamp, counting copies and flagging price conflicts."""
    return (
        valid_ticks(ticks)
        .groupBy("symbol", "ts")
        .agg(
            F.max("tick_id").alias("tick_id"),
            max_by("price", "tick_id").alias("price"),
            count("*").alias("copies"),
            (F.min("price") != F.max("price")).alias("conflicting"),
        )
    )


def missing_quotes(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each distinct (symbol, ts, price) in valid `quotes` but not in `ticks`, with its `first_message_id`.

    Only ticks within the quotes' time range are shuffled. The anti-join is implemented as a union and group-by,
    so partial aggregation removes duplicates before the shuffle. `quotes` is scanned twice.
    """
    key_cols = ["symbol", "ts", "price"]
    stored = valid_ticks(prices_between(ticks, *time_bounds(quotes, "ts"))).select(
        *key_cols
    )
    return (
        quotes.select(*key_cols, "message_id")
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.min("message_id").alias("first_message_id"),
            bool_or(col("message_id").isNull()).alias("stored"),
        )
        .filter(~col("stored"))
        .select("first_message_id", *key_cols)
    )


def tick_totals() -> list[Column]:
    """Return the additive aggregates `ticks`, `price_count` and `price_sum`."""
    return [
        count("*").alias("ticks"),
        count("price").alias("price_count"),
        F.sum("price").alias("price_sum"),
    ]


def daily_totals(ticks: DataFrame) -> DataFrame:
    """Aggregate tick totals by lower-cased symbol and UTC day."""
    return (
        lowercase_symbols(ticks)
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(*tick_totals())
    )


def mean_price() -> Column:
    """Compute the mean price from `price_sum` and `price_count`, or null if the count is zero."""
    return try_divide("price_sum", "price_count")
