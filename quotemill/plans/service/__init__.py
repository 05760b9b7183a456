"""Queries for the history service and its request log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.time import timestamp_literal
from quotemill.jobs import service
from quotemill.operators import arrivals, history, requests
from quotemill.operators.answers import answer_requests
from quotemill.operators.bar_log import latest_bars
from quotemill.operators.messages import good_quotes
from quotemill.plans.defaults import LEADING_ASSET, REPORT_TIME
from quotemill.sources.datasets import BAR_LOG, HISTORY_REQUESTS, PRICES, QUOTE_MESSAGES
from quotemill.sources.scratch import materialize, scratch_folder


def symbol_price_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEADING_ASSET,
    timeframe: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return an asset's price history, defaulting to its latest daily bars."""
    return service.history(
        spark, BAR_LOG.path(data_dir), PRICES.path(data_dir), symbol, timeframe, now
    )


def symbol_monthly_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEADING_ASSET,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Average an asset's raw prices by calendar month over the last 60 days."""
    return symbol_price_history(spark, data_dir, symbol, "1m", now)


def symbol_yearly_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str = LEADING_ASSET,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Average an asset's raw prices by calendar year over the last 365 days."""
    return symbol_price_history(spark, data_dir, symbol, "1y", now)


def latest_ten_bars(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return every asset's price history for each fixed timeframe."""
    history_df = history.bar_histories(
        latest_bars(BAR_LOG.load(spark, data_dir)), timestamp_literal(now)
    )
    return history_df.select(
        "timeframe", "symbol", "position", col("label").alias("date"), "price"
    )


def calendar_price_history(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return every asset's monthly and yearly price history."""
    history_df = history.calendar_histories(
        PRICES.load(spark, data_dir), timestamp_literal(now)
    )
    return history_df.select(
        "timeframe", "symbol", col("label").alias("day"), "position", "price"
    )


def latest_bars_wide(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Pivot the latest average price for each fixed timeframe into one row per asset."""
    return history.pivot_latest_bars(
        latest_bars(BAR_LOG.load(spark, data_dir)), timestamp_literal(now)
    )


def validate_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its validation error, or its source table and time range if valid."""
    validated_df = requests.deduplicate_requests(HISTORY_REQUESTS.load(spark, data_dir))
    return validated_df.select(
        "request_id", "symbol", "timeframe", "status", "error", "source", "lower_bound"
    )


def serve_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each valid request in the log, as of its request time."""
    input_paths = (
        dataset.path(data_dir) for dataset in (HISTORY_REQUESTS, BAR_LOG, PRICES)
    )
    return service.serve(spark, *input_paths, scratch_folder(spark, "refused"))


def history_answer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often responses were empty or incomplete, per timeframe and day."""
    requests_df = materialize(
        requests.deduplicate_requests(HISTORY_REQUESTS.load(spark, data_dir))
    )
    responses_df = answer_requests(
        requests_df,
        latest_bars(BAR_LOG.load(spark, data_dir)),
        PRICES.load(spark, data_dir),
    )
    return requests.response_stats(requests_df, responses_df)


def history_json_responses(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Precompute a JSON response for every requested asset and timeframe."""
    input_paths = (
        dataset.path(data_dir) for dataset in (HISTORY_REQUESTS, BAR_LOG, PRICES)
    )
    return service.publish_responses(
        spark, *input_paths, scratch_folder(spark, "responses"), now
    )


def peek_next_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next topic messages as the live response to requests for the two shortest timeframes."""
    requests_df = HISTORY_REQUESTS.load(spark, data_dir).drop("symbol").distinct()
    return arrivals.get_next_messages(requests_df, QUOTE_MESSAGES.load(spark, data_dir))


def price_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known price and its staleness as of each request."""
    requests_df = requests.deduplicate_requests(HISTORY_REQUESTS.load(spark, data_dir))
    return arrivals.get_as_of_prices(
        requests_df, good_quotes(QUOTE_MESSAGES.load(spark, data_dir))
    )


def approx_popular_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the assets and timeframes requested often enough to be worth caching."""
    return requests.popular_histories(HISTORY_REQUESTS.load(spark, data_dir))
