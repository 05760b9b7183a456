"""Approximate aggregates using mergeable sketches, whose size is independent of an asset's tick count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from quotemill.functions.time import date_label, utc_month, window_index
from quotemill.operators.prices import valid_ticks, ticks_with_symbol_and_time
from quotemill.timeframes import FIXED_TIMEFRAMES

# The quantile sketch has a relative rank error of at most 1 / PRICE_ACCURACY.
PRICE_ACCURACY = 1000
# 2 ** COUNT_BITS HyperLogLog registers give distinct counts a standard error of 0.8%.
COUNT_BITS = 14

_MONTH_LABEL_LENGTH = len("yyyy-MM")


def monthly_price_bands(ticks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of valid prices per symbol and month."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        valid_ticks(ticks)
        .groupBy("symbol", utc_month("ts").alias("month"))
        .agg(
            count("*").alias("ticks"),
            percentile_approx(
                "price", list(percentiles.values()), PRICE_ACCURACY
            ).alias("quantiles"),
        )
        .select(
            "symbol",
            date_label(col("month"), _MONTH_LABEL_LENGTH).alias("month"),
            "ticks",
            *[col("quantiles")[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def estimated_bar_counts(ticks: DataFrame) -> DataFrame:
    """Estimate symbol and bar counts for each timeframe, per month and overall, without building the bars.

    The `all` period is computed by merging the monthly sketches, so the ticks are scanned only once.
    """
    key_hashes = {"symbols": xxhash64("symbol")}
    key_hashes |= {
        t.name: xxhash64("symbol", window_index("ts", t.seconds))
        for t in FIXED_TIMEFRAMES
    }
    monthly_sketches = (
        ticks_with_symbol_and_time(ticks)
        .select(
            utc_month("ts").alias("month"),
            *[key_hash.alias(name) for name, key_hash in key_hashes.items()],
        )
        .groupBy("month")
        .agg(
            count("*").alias("ticks"),
            *[hll_sketch_agg(name, COUNT_BITS).alias(name) for name in key_hashes],
        )
    )
    estimates = (
        monthly_sketches.withColumn(
            "period",
            explode(array(date_label(col("month"), _MONTH_LABEL_LENGTH), lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.sum("ticks").alias("ticks"),
            *[hll_sketch_estimate(hll_union_agg(n)).alias(n) for n in key_hashes],
        )
    )
    long_form = estimates.unpivot(
        ["period", "ticks", "symbols"],
        [t.name for t in FIXED_TIMEFRAMES],
        "timeframe",
        "bars",
    )
    return long_form.select("timeframe", "period", "ticks", "symbols", "bars")
