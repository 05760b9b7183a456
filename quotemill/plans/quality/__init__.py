"""Data quality checks and outlier-resistant statistics for raw prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import clipping, quality, sketches
from quotemill.sources.datasets import PRICE_TICKS


def zero_price_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the downward bias in each daily average caused by prices stored as 0."""
    return quality.zero_bias(PRICE_TICKS.load(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in each asset's ticks."""
    return quality.outages(PRICE_TICKS.load(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where an asset's price was unchanged for at least five ticks and one minute."""
    return quality.stale_price_runs(PRICE_TICKS.load(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks priced at more than twice or less than half their asset's weekly median."""
    return quality.spikes(PRICE_TICKS.load(spark, data_dir))


def sigma_clipped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly average prices, iteratively sigma-clipping outliers until none remain."""
    return clipping.sigma_clipped_weekly_means(PRICE_TICKS.load(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per asset and month."""
    return sketches.monthly_price_bands(PRICE_TICKS.load(spark, data_dir))
