"""Queries for the time series and technical indicators on an asset's price chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import assets, averages, bars, indicators
from quotemill.operators.closes import daily_closes, daily_returns, hourly_closes
from quotemill.operators.messages import good_quotes
from quotemill.sources.datasets import PRICE_TICKS, QUOTE_MESSAGES


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly, daily and weekly OHLC (open, high, low, close) candles."""
    return bars.candles(PRICE_TICKS.load(spark, data_dir))


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly average prices, forward-filling hours without ticks for up to a day."""
    return bars.forward_fill_hourly_prices(PRICE_TICKS.load(spark, data_dir))


def renamed_asset_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one continuous series of daily closes per asset, across symbol changes."""
    symbol_groups = assets.group_symbols_by_logo(QUOTE_MESSAGES.load(spark, data_dir))
    return assets.daily_closes_by_asset(
        PRICE_TICKS.load(spark, data_dir), symbol_groups
    )


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), which is not biased by bursts of polling."""
    return averages.daily_twap(PRICE_TICKS.load(spark, data_dir))


def volume_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volume-weighted average price (VWAP) from each quote's reported volume."""
    return averages.daily_vwap(
        good_quotes(QUOTE_MESSAGES.load(spark, data_dir), "volume")
    )


def trailing_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling 24-hour average, high and low at every tick timestamp."""
    return averages.rolling_price_stats(PRICE_TICKS.load(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations around the 20-period moving average of hourly closes."""
    return indicators.bollinger_bands(hourly_closes(PRICE_TICKS.load(spark, data_dir)))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 7- and 30-period moving averages of daily closes cross."""
    return indicators.crossovers(daily_closes(PRICE_TICKS.load(spark, data_dir)))


def exponential_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of hourly closes, and the signal line of their ratio."""
    return indicators.ema_signals(hourly_closes(PRICE_TICKS.load(spark, data_dir)))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) of daily closes."""
    return indicators.wilder_rsi(daily_closes(PRICE_TICKS.load(spark, data_dir)))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their annualised 30-day rolling volatility."""
    return indicators.annualised_volatility(
        daily_returns(daily_closes(PRICE_TICKS.load(spark, data_dir)))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and its recovery date."""
    return indicators.max_drawdowns(daily_closes(PRICE_TICKS.load(spark, data_dir)))


def simplify_price_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each asset's hourly closes, preserving the line's shape, so that long charts render quickly."""
    return indicators.simplified_lines(hourly_closes(PRICE_TICKS.load(spark, data_dir)))
