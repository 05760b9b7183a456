"""Queries that compare assets with each other and with the whole market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import correlation, market
from quotemill.operators.closes import daily_closes, daily_returns
from quotemill.operators.messages import good_quotes
from quotemill.plans.defaults import LEADING_ASSET
from quotemill.sources.datasets import PRICE_TICKS, QUOTE_MESSAGES


def _closing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.closing_quotes(
        good_quotes(QUOTE_MESSAGES.load(spark, data_dir), "market_cap")
    )


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(daily_closes(PRICE_TICKS.load(spark, data_dir)))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets daily by market capitalisation, with their market share and previous day's rank."""
    return market.cap_ranking(_closing_quotes(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily cap-weighted market index that is unaffected by assets entering or leaving."""
    return market.cap_index(_closing_quotes(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return market.top_movers(_returns(spark, data_dir))


def cross_rates(
    spark: SparkSession, data_dir: str, base: str = LEADING_ASSET
) -> DataFrame:
    """Convert prices from dollars to units of the `base` asset."""
    return market.rates_in(PRICE_TICKS.load(spark, data_dir), base)


def recomputed_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the percentage changes reported in quotes with those recomputed from stored prices."""
    quotes = good_quotes(QUOTE_MESSAGES.load(spark, data_dir), *market.VARIATION_FIELDS)
    return market.reconcile_variations(quotes, PRICE_TICKS.load(spark, data_dir))


def market_beta(
    spark: SparkSession, data_dir: str, leader: str = LEADING_ASSET
) -> DataFrame:
    """Compute the beta of each asset's daily returns against the benchmark asset `leader`."""
    return market.betas(_returns(spark, data_dir), leader)


def market_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day and one-day-lagged market correlations; thinly traded or stale assets tend to lag."""
    return market.lagged_market_correlations(_returns(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five most correlated peers by daily returns."""
    return correlation.most_correlated_peers(_returns(spark, data_dir))


def co_moving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets whose daily returns are correlated."""
    return correlation.correlated_groups(_returns(spark, data_dir))
