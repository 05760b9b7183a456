"""Logo history and asset identity resolution, based on the logos in topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, sha2, struct, unhex, when

from quotemill.functions.time import time_sort_key, utc_day
from quotemill.operators.components import connected_groups
from quotemill.operators.joins import skew_join
from quotemill.operators.messages import timestamped_quotes, decode_quotes
from quotemill.operators.ordering import (
    FrameBounds,
    greatest,
    least,
    with_running_aggregates,
    total,
)
from quotemill.operators.prices import valid_ticks
from quotemill.sources.scratch import materialize


def build_logo_versions(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 logo history per symbol. A version is valid from its first quote until the next version."""
    observations = materialize(
        timestamped_quotes(messages, ["symbol", "logo", "ts"])
        .dropna(subset=["symbol", "logo"])
        .groupBy("symbol", "ts")
        .agg(max_by("logo", "message_id").alias("logo"))
    )
    with_previous = with_running_aggregates(
        observations,
        ["symbol"],
        ["ts"],
        previous=greatest(struct("ts", "logo"), FrameBounds.BEFORE),
    )
    changes = materialize(
        with_previous.filter(~col("logo").eqNullSafe(col("previous.logo"))).drop(
            "previous"
        )
    )
    versions = with_running_aggregates(
        changes,
        ["symbol"],
        ["ts"],
        version=total(lit(1)),
        valid_to=least(col("ts"), FrameBounds.AFTER),
    )
    return versions.select(
        "symbol",
        col("version").cast("int"),
        "logo",
        col("ts").alias("valid_from"),
        "valid_to",
    )


def group_symbols_by_logo(messages: DataFrame) -> DataFrame:
    """Group symbols into connected components by shared logo, e.g. the old and new symbols of a renamed asset.

    Each symbol is linked only to the minimum symbol for its logo, which avoids an all-pairs join on common logos.
    """
    logo_hash = when(col("logo") != "", unhex(sha2("logo", 256))).alias("logo")
    quotes = decode_quotes(messages, ["symbol", "logo"]).filter(col("symbol") != "")
    symbol_logos = materialize(quotes.select("symbol", logo_hash).distinct())
    min_symbols = (
        symbol_logos.filter(col("logo").isNotNull())
        .groupBy("logo")
        .agg(F.min("symbol").alias("b"))
    )
    return connected_groups(
        symbol_logos,
        skew_join(symbol_logos.withColumnRenamed("symbol", "a"), min_symbols, ["logo"]),
    )


def daily_closes_by_asset(ticks: DataFrame, symbol_groups: DataFrame) -> DataFrame:
    """Return the daily close of each `asset` (a group of symbols) and the `symbol` it was quoted under."""
    sort_key = time_sort_key("tick_id")
    symbol_closes = (
        valid_ticks(ticks)
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(max_by("price", sort_key).alias("close"), F.max(sort_key).alias("order"))
    )
    return (
        skew_join(symbol_closes, symbol_groups, ["symbol"], "left")
        .groupBy(coalesce("group_symbol", "symbol").alias("asset"), "day")
        .agg(*[max_by(name, "order").alias(name) for name in ("symbol", "close")])
    )
