"""Queries that build or maintain the bar tables and the raw price store, and return the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import bars, prices
from quotemill.operators.bar_log import bar_gaps, replayed_batches
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.sketches import estimated_bar_counts
from quotemill.plans.defaults import REPORT_TIME
from quotemill.sources.datasets import BAR_LOG, PRICE_TICKS, QUOTE_MESSAGES
from quotemill.sources.scratch import scratch_folder
from quotemill.sources.store import BarStore
from quotemill.timeframes import COARSE_TIMEFRAMES


def backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight bar tables from the full raw price history."""
    return bars.backfill(
        spark, PRICE_TICKS.path(data_dir), scratch_folder(spark, "store")
    )


def approx_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many symbols and bars a backfill would write, without running it."""
    return estimated_bar_counts(PRICE_TICKS.load(spark, data_dir))


def compact_bar_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar update log into tables holding the latest bar per symbol and window."""
    return bars.compact_log(
        spark, BAR_LOG.path(data_dir), scratch_folder(spark, "store")
    )


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the bar log as ranges to backfill."""
    return bar_gaps(BAR_LOG.load(spark, data_dir))


def replayed_bar_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find micro-batches written to the bar log more than once and report whether the replay changed prices."""
    return replayed_batches(BAR_LOG.load(spark, data_dir))


def upsert_topic_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's bars into the compacted bar log and return each bar with its merge outcome."""
    store_path = scratch_folder(spark, "store")
    bars.compact_log(spark, BAR_LOG.path(data_dir), store_path)
    return bars.upsert_topic(spark, QUOTE_MESSAGES.path(data_dir), store_path)


def refresh_bars_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly, daily and weekly bars incrementally from weekly batches of messages."""
    store_path = scratch_folder(spark, "store")
    bars.refresh(spark, QUOTE_MESSAGES.path(data_dir), store_path, until=datetime.max)
    return (
        BarStore(spark, store_path, COARSE_TIMEFRAMES)
        .read()
        .select(*BAR_KEY, "avg_price", "price_count", "loads")
    )


def merge_topic_into_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw price store from the topic and return the quotes that were missing."""
    ticks_path = PRICE_TICKS.path(data_dir)
    topic_path = QUOTE_MESSAGES.path(data_dir)
    return prices.merge_topic(
        spark, ticks_path, topic_path, scratch_folder(spark, "merged")
    )


def dedupe_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw price store by symbol and timestamp."""
    cleaned_path = scratch_folder(spark, "cleaned")
    quarantine_path = scratch_folder(spark, "quarantine")
    return prices.dedupe(
        spark, PRICE_TICKS.path(data_dir), cleaned_path, quarantine_path
    )


def expire_old_prices(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Drop ticks older than the longest history lookback and return the daily bars that replace them."""
    archive_path = scratch_folder(spark, "archive")
    retained_path = scratch_folder(spark, "retained")
    return prices.expire(
        spark, PRICE_TICKS.path(data_dir), archive_path, retained_path, now
    )
