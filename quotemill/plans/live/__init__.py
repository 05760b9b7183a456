"""Queries that run a streaming job over archived data and return its output tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.messages import QUOTE_FIELDS, decode_quotes
from quotemill.plans.defaults import REPORT_TIME, RESTART_TIME
from quotemill.sources.datasets import (
    HISTORY_REQUESTS,
    PRICE_TICKS,
    QUOTE_MESSAGES,
    QUOTE_PAGES,
    WATCHLIST,
)
from quotemill.sources.deliveries import split_at_arrival_time, split_by_arrival_week
from quotemill.sources.scratch import scratch_folder
from quotemill.sources.store import BarStore
from quotemill.sources.topics import FOLDER_PREFIX, open_topic
from quotemill.streaming import alerts, collector, consumer, pushes, sessions, views
from quotemill.streaming.replay import replay


def _output_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    return scratch_folder(spark, "output"), scratch_folder(spark, "checkpoint")


def stream_pages_to_topic(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Run the polling collector with a mid-stream restart and return the quotes published to the topic."""
    topic_path, checkpoint = _output_and_checkpoint(spark)
    topic = FOLDER_PREFIX + topic_path
    batches = split_at_arrival_time(
        QUOTE_PAGES.load(spark, data_dir), "fetched_at", restart_at
    )
    replay(
        batches,
        lambda pages_path: collector.follow_pages(
            spark, pages_path, WATCHLIST.path(data_dir), topic, checkpoint
        ),
    )
    return decode_quotes(open_topic(topic).read(spark)).select(*QUOTE_FIELDS)


def stream_topic_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the resulting raw price table."""
    prices_path, checkpoint = _output_and_checkpoint(spark)
    consumer.store_prices(spark, QUOTE_MESSAGES.path(data_dir), prices_path, checkpoint)
    return PRICE_TICKS.read(spark, prices_path).withColumnRenamed(
        "tick_id", "message_id"
    )


def stream_topic_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the eight resulting bar tables."""
    store_path, checkpoint = _output_and_checkpoint(spark)
    consumer.consume(spark, QUOTE_MESSAGES.path(data_dir), store_path, checkpoint)
    return BarStore(spark, store_path).read()


def stream_bars_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Return the bar tables after a consumer restart: open bars resume, and late quotes for closed bars are dropped."""
    store_path, checkpoint = _output_and_checkpoint(spark)
    batches = split_at_arrival_time(
        QUOTE_MESSAGES.load(spark, data_dir), "received_at", restart_at
    )
    replay(
        batches, lambda topic: consumer.consume(spark, topic, store_path, checkpoint)
    )
    return BarStore(spark, store_path).read()


def pages_to_history(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Run the pipeline end to end, from pages through topic and store to each watchlist asset's ten histories."""
    input_paths = QUOTE_PAGES.path(data_dir), WATCHLIST.path(data_dir)
    topic = FOLDER_PREFIX + scratch_folder(spark, "topic")
    return consumer.run_chain(
        spark, *input_paths, topic, *_output_and_checkpoint(spark), now
    )


def stream_bar_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in weekly batches and return the change feed of the daily bars."""
    log_path, checkpoint = _output_and_checkpoint(spark)
    messages = QUOTE_MESSAGES.load(spark, data_dir)
    batches = split_by_arrival_week(messages, "received_at") or [messages]
    return replay(
        batches, lambda topic: views.log_daily_bars(spark, topic, log_path, checkpoint)
    )


def stream_deduplicated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars after deduplicating retried messages."""
    return views.keep_deduplicated_bars(
        spark, QUOTE_MESSAGES.path(data_dir), *_output_and_checkpoint(spark)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full quote for each asset."""
    return views.keep_latest_quotes(
        spark, QUOTE_MESSAGES.path(data_dir), *_output_and_checkpoint(spark)
    )


def stream_watchlist_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist asset's average price over a one-hour window that slides every five minutes."""
    input_paths = QUOTE_MESSAGES.path(data_dir), WATCHLIST.path(data_dir)
    return views.keep_sliding_averages(
        spark, *input_paths, *_output_and_checkpoint(spark)
    )


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of finalised hourly candles."""
    return views.archive_candles(
        spark, QUOTE_MESSAGES.path(data_dir), *_output_and_checkpoint(spark)
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion metrics: message volume, invalid messages, zero prices and latency."""
    return views.keep_ingest_health(
        spark, QUOTE_MESSAGES.path(data_dir), *_output_and_checkpoint(spark)
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each asset's quotes into polling sessions, split by gaps of more than a minute."""
    return sessions.track_sessions(
        spark, QUOTE_MESSAGES.path(data_dir), *_output_and_checkpoint(spark)
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an asset's price changes by more than five percent between consecutive quotes."""
    return alerts.raise_alerts(
        spark, QUOTE_MESSAGES.path(data_dir), *_output_and_checkpoint(spark)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with the last known price whenever an asset has no quotes for a day."""
    return alerts.report_silences(
        spark, QUOTE_MESSAGES.path(data_dir), *_output_and_checkpoint(spark)
    )


def stream_push_next_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the first quote for its asset that arrives within a minute."""
    input_paths = HISTORY_REQUESTS.path(data_dir), QUOTE_MESSAGES.path(data_dir)
    return pushes.push_quotes(spark, *input_paths, *_output_and_checkpoint(spark)).drop(
        "requested_at"
    )
