"""Queries for model training and scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import training
from quotemill.models import anomalies, regimes, volatility
from quotemill.operators.closes import daily_closes, daily_returns
from quotemill.operators.messages import decode_quotes
from quotemill.plans.defaults import FIRST_TEST_DAY
from quotemill.sources.datasets import PRICE_TICKS, QUOTE_MESSAGES
from quotemill.sources.scratch import scratch_folder


def next_day_price_forecast(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on the days before `test_from` and return actual and forecast daily closes for the test set."""
    return training.train_forecast(
        spark, PRICE_TICKS.path(data_dir), scratch_folder(spark, "model"), test_from
    )


def price_direction_classifier(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on the days before `test_from` and return test set labels and predicted probabilities of a higher close."""
    return training.train_direction(
        spark, PRICE_TICKS.path(data_dir), scratch_folder(spark, "model"), test_from
    )


def asset_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four risk profiles by typical return magnitude and fraction of up days."""
    return training.train_profiles(
        spark, PRICE_TICKS.path(data_dir), scratch_folder(spark, "model")
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per asset and forecast its next-day volatility."""
    return volatility.fit_garch(
        daily_returns(daily_closes(PRICE_TICKS.load(spark, data_dir)))
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's market regime as low or high volatility."""
    return regimes.detect_daily_regimes(
        daily_returns(daily_closes(PRICE_TICKS.load(spark, data_dir)))
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message for anomalies that suggest a scraping error, and identify the field responsible."""
    return anomalies.score_anomalies(
        decode_quotes(QUOTE_MESSAGES.load(spark, data_dir))
    )
