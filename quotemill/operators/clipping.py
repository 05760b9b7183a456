"""Sigma clipping: averages computed by iteratively removing outliers until none remain."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_pop, when

from quotemill.functions.time import window_start
from quotemill.operators.joins import skew_join
from quotemill.operators.prices import valid_ticks
from quotemill.sources.scratch import materialize
from quotemill.timeframes import WEEK

SIGMA_THRESHOLD = 3.0
# Tolerance as a fraction of the mean, so that rounding error alone never removes a price.
RELATIVE_TOLERANCE = 1e-9

_GROUP_KEYS = ("symbol", "window_start")
_SCALE = 2.0**600


def _scaled_statistic(agg_fn: Callable[[Column], Column]) -> Column:
    """Apply `agg_fn` to `price`, rescaling so that squaring the maximum price cannot overflow or underflow."""
    price, max_price = col("price"), F.max("price")
    return (
        when(max_price > 1e100, agg_fn(price / _SCALE) * _SCALE)
        .when(max_price < 1e-100, agg_fn(price * _SCALE) / _SCALE)
        .otherwise(agg_fn(price))
    )


def _within_clip_bounds(price_col: str) -> Column:
    mean = col("clipped_avg")
    return ~(
        F.abs(col(price_col) - mean)
        > SIGMA_THRESHOLD * col("deviation") + RELATIVE_TOLERANCE * mean
    )


def sigma_clipped_weekly_means(ticks: DataFrame) -> DataFrame:
    """Compute the sigma-clipped weekly mean of valid prices per symbol.

    Each iteration removes prices more than three standard deviations from the mean of the remaining prices;
    `rounds` counts the iterations that removed any. An iteration is one aggregation, so no task collects a
    whole week, and it reads only the remaining prices of weeks that have not converged.
    """
    week = window_start("ts", WEEK).alias("window_start")
    prices = valid_ticks(ticks).select(
        "symbol", week, "price", lit(None).cast("long").alias("size")
    )
    metrics = [
        _scaled_statistic(avg).alias("clipped_avg"),
        _scaled_statistic(stddev_pop).alias("deviation"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        count("*").alias("kept"),
        coalesce(F.max("size"), count("*")).alias("size"),
    ]
    is_converged = _within_clip_bounds("low") & _within_clip_bounds("high")
    removed_count = (col("size") - col("kept")).alias("removed")
    results = []
    while True:
        weekly_stats = materialize(prices.groupBy(*_GROUP_KEYS).agg(*metrics))
        iterations = lit(len(results)).alias("rounds")
        results.append(
            weekly_stats.filter(is_converged).select(
                *_GROUP_KEYS, "clipped_avg", "kept", removed_count, iterations
            )
        )
        unconverged = weekly_stats.filter(~is_converged)
        if unconverged.isEmpty():
            return reduce(DataFrame.union, results)
        inliers = skew_join(prices.drop("size"), unconverged, _GROUP_KEYS).filter(
            _within_clip_bounds("price")
        )
        prices = materialize(inliers.select(*prices.columns))
