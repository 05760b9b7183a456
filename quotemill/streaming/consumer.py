"""Streaming consumer that updates a serving store from the quote topic.

One query decodes the topic into a narrow feed, so each message is fetched and parsed once rather than nine times.
The raw price table and the eight bar tables are populated from that feed. They use separate queries because each
has its own watermark, trigger interval and checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from quotemill.functions.time import timestamp_literal
from quotemill.operators.bars import streaming_bars
from quotemill.operators.history import all_histories
from quotemill.operators.messages import PRICE_FIELDS, decode_quotes
from quotemill.operators.prices import with_pruning_columns
from quotemill.sources.datasets import PRICES
from quotemill.sources.feed import QuoteFeed
from quotemill.sources.files import require_locations
from quotemill.sources.store import BarStore, price_table, price_table_path
from quotemill.sources.topics import open_topic
from quotemill.streaming.collector import start_collector
from quotemill.streaming.runner import QueryConfig, StreamJob
from quotemill.timeframes import FIXED_TIMEFRAMES, PRICE_TABLE

# Longer windows produce fewer bars, and their seven queries run concurrently, so each needs fewer partitions.
_COARSE_PARTITION_FRACTION = 0.25
# A tick is much smaller than its message, so a few tasks can write the feed, which keeps the file count low.
_FEED_PARTITION_FRACTION = 0.05


def _timestamped_ticks(spark: SparkSession, topic: str, zone: str) -> DataFrame:
    """Stream timestamped quotes with `message_id` as `tick_id`, recording kept and dropped counts as metrics."""
    is_missing_ts = col("ts").isNull()
    return (
        decode_quotes(open_topic(topic).stream(spark), PRICE_FIELDS, zone)
        .select(col("message_id").alias("tick_id"), *PRICE_FIELDS)
        .observe(
            "intake",
            count_if(~is_missing_ts).alias("stored"),
            count_if(is_missing_ts).alias("not_stored"),
        )
        .filter(~is_missing_ts)
    )


def start_consumer(job: StreamJob, topic: str, store: str, zone: str = "UTC") -> None:
    """Start the queries that populate a store's raw price table and its eight bar tables."""
    feed = QuoteFeed(job.spark, store)
    job.start(
        "feed",
        feed.writer(_timestamped_ticks(job.spark, topic, zone)),
        QueryConfig(share=_FEED_PARTITION_FRACTION),
        observed=True,
    )
    job.catch_up()
    ticks = feed.follow()
    job.write_table(
        PRICE_TABLE,
        with_pruning_columns(ticks),
        price_table(job.spark, price_table_path(store)),
    )
    tables = BarStore(job.spark, store).tables
    for timeframe in FIXED_TIMEFRAMES:
        config = QueryConfig(
            timeframe.interval,
            share=(
                1.0 if timeframe is FIXED_TIMEFRAMES[0] else _COARSE_PARTITION_FRACTION
            ),
        )
        job.write_table(
            timeframe.table,
            streaming_bars(ticks, timeframe),
            tables[timeframe.name],
            config,
        )


def store_prices(
    spark: SparkSession,
    topic: str,
    prices: str,
    checkpoint: str,
    zone: str = "UTC",
    live: bool = False,
) -> dict[str, int]:
    """Append the topic's quotes, including late ones, to a raw price table. Returns stored and dropped counts."""
    require_locations(topic=topic, prices=prices, checkpoint=checkpoint)
    with StreamJob(spark, checkpoint, live) as job:
        ticks = with_pruning_columns(_timestamped_ticks(spark, topic, zone))
        job.write_table(
            "topic_to_prices", ticks, price_table(spark, prices), observed=True
        )
    return dict(job.counts)


def consume(
    spark: SparkSession,
    topic: str,
    store: str,
    checkpoint: str,
    zone: str = "UTC",
    live: bool = False,
) -> dict[str, int]:
    """Maintain a serving store's raw prices and its bars for all eight timeframes.

    Each timeframe accepts quotes up to one window length late and, in live mode, triggers once per window
    length. `zone` is the collectors' time zone. Returns the counts of stored and dropped messages.
    """
    require_locations(topic=topic, store=store, checkpoint=checkpoint)
    with StreamJob(spark, checkpoint, live) as job:
        start_consumer(job, topic, store, zone)
    return dict(job.counts)


def run_chain(
    spark: SparkSession,
    pages: str,
    watchlist: str,
    topic: str,
    store: str,
    checkpoint: str,
    now: datetime | None = None,
    live: bool = False,
) -> DataFrame:
    """Run the collector and consumer together, then return each asset's history for all ten timeframes."""
    require_locations(
        pages=pages,
        watchlist=watchlist,
        topic=topic,
        store=store,
        checkpoint=checkpoint,
    )
    with StreamJob(spark, checkpoint, live) as job:
        start_collector(job, pages, watchlist, topic)
        job.catch_up()
        start_consumer(job, topic, store)
    return all_histories(
        BarStore(spark, store).read(),
        PRICES.read(spark, price_table_path(store)),
        timestamp_literal(now),
    )
