"""Materialized views maintained by streaming aggregations over the quote topic.

Spark partially aggregates by key before the shuffle, so a hot symbol adds no more state,
and no more load on any single task, than a low-volume one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    unix_seconds,
    window,
)

from quotemill.functions.time import add_seconds, window_start
from quotemill.operators.bars import ohlc_aggregates
from quotemill.operators.listings import filter_watched
from quotemill.operators.messages import (
    PRICE_FIELDS,
    QUOTE_FIELDS,
    timestamped_quotes,
    decode_quotes,
    good_quotes,
)
from quotemill.operators.prices import is_valid_tick
from quotemill.operators.watermarks import window_bounds, with_shifted_watermark
from quotemill.session import ship_module_to_executors
from quotemill.sources.datasets import WATCHLIST
from quotemill.sources.tables import Table
from quotemill.sources.topics import open_topic
from quotemill.streaming.runner import StreamJob, write_batch_idempotently
from quotemill.timeframes import DAY, HOUR

ship_module_to_executors(__name__)

# A message that arrives more than this many seconds after its event time counts as delayed.
DELAY_SECONDS = 10

_WINDOW_KEY = ("symbol", "window_start")


def _maintain_view(
    df: DataFrame, key_columns: Sequence[str], path: str, checkpoint: str, live: bool
) -> DataFrame:
    table = Table(df.sparkSession, path, key_columns)
    with StreamJob(df.sparkSession, checkpoint, live) as job:
        job.write_table("view", df, table)
    return table.read()


def _count_and_mean() -> list[Column]:
    return [count("*").alias("quotes"), avg("price").alias("avg_price")]


def log_daily_bars(
    spark: SparkSession, topic: str, table: str, checkpoint: str, live: bool = False
) -> DataFrame:
    """Append each updated daily bar average to a changelog, with the 1-based micro-batch number as `delivery`.

    There is no watermark, so late quotes are never dropped and the state retains one entry per symbol and day.
    """
    bars = (
        timestamped_quotes(open_topic(topic).stream(spark))
        .groupBy("symbol", window_start("ts", DAY).alias("window_start"))
        .agg(avg("price").alias("avg_price"))
    )

    def with_batch_number(updated_bars: DataFrame, batch_id: int) -> DataFrame:
        return updated_bars.select(lit(batch_id + 1).alias("delivery"), "*")

    changelog = Table(spark, table).create(with_batch_number(bars, 0).schema)
    with StreamJob(spark, checkpoint, live) as job:

        def append_batch(updated_bars: DataFrame, batch_id: int) -> None:
            write_batch_idempotently(
                changelog,
                with_batch_number(updated_bars, batch_id),
                job.batch(batch_id),
            )

        job.start(
            "log", bars.writeStream.outputMode("update").foreachBatch(append_batch)
        )
    return changelog.read()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.Table.from_batches([batch])
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def keep_deduplicated_bars(
    spark: SparkSession, topic: str, table: str, checkpoint: str, live: bool = False
) -> DataFrame:
    """Maintain one-minute bars over quotes deduplicated by symbol, timestamp and price.

    A bar accepts quotes and retains its deduplication state until the latest event time is a minute past its end.
    Spark shuffles all duplicates of a quote to a single task, so each task deduplicates locally first.
    """
    quotes = good_quotes(open_topic(topic).stream(spark)).select(*PRICE_FIELDS)
    bars = (
        with_shifted_watermark(
            quotes.mapInArrow(_deduplicate_within_batches, quotes.schema), "1 minute"
        )
        .select(
            "symbol",
            window("ts", "1 minute"),
            unix_seconds("ts").alias("second"),
            "price",
        )
        .dropDuplicates()
        .groupBy("symbol", "window")
        .agg(*_count_and_mean())
        .select("symbol", window_bounds()[0], "quotes", "avg_price")
    )
    return _maintain_view(bars, _WINDOW_KEY, table, checkpoint, live)


def keep_latest_quotes(
    spark: SparkSession, topic: str, table: str, checkpoint: str, live: bool = False
) -> DataFrame:
    """Maintain each symbol's latest valid quote, with all its fields. A late quote never overwrites a newer one."""
    value_fields = [field for field in QUOTE_FIELDS if field not in ("symbol", "ts")]
    latest_quotes = (
        decode_quotes(open_topic(topic).stream(spark))
        .filter(is_valid_tick())
        .groupBy("symbol")
        .agg(F.max(struct("ts", "message_id", *value_fields)).alias("newest"))
        .select(
            "symbol",
            *[f"newest.{field}" for field in ("message_id", "ts", *value_fields)],
        )
    )
    return _maintain_view(latest_quotes, ["symbol"], table, checkpoint, live)


def keep_sliding_averages(
    spark: SparkSession,
    topic: str,
    watchlist: str,
    table: str,
    checkpoint: str,
    live: bool = False,
) -> DataFrame:
    """Maintain each watchlist symbol's average price over one-hour windows that slide every five minutes."""
    watched_quotes = filter_watched(
        good_quotes(open_topic(topic).stream(spark)), WATCHLIST.read(spark, watchlist)
    )
    averages = (
        with_shifted_watermark(watched_quotes, "1 hour")
        .groupBy("symbol", window("ts", "1 hour", "5 minutes"))
        .agg(*_count_and_mean())
        .select("symbol", *window_bounds(), "quotes", "avg_price")
    )
    return _maintain_view(averages, _WINDOW_KEY, table, checkpoint, live)


def archive_candles(
    spark: SparkSession, topic: str, archive: str, checkpoint: str, live: bool = False
) -> DataFrame:
    """Append each hourly candle to a Parquet archive once, when the latest event time is an hour past its end."""
    candles = (
        with_shifted_watermark(good_quotes(open_topic(topic).stream(spark)), "1 hour")
        .groupBy("symbol", window("ts", "1 hour"))
        .agg(*ohlc_aggregates("message_id"), count("*").alias("quotes"))
        .select("symbol", window_bounds()[0], "open", "high", "low", "close", "quotes")
    )
    with StreamJob(spark, checkpoint, live) as job:
        job.start(
            "candles", candles.writeStream.format("parquet").option("path", archive)
        )
    return spark.read.schema(candles.schema).parquet(archive)


def keep_ingest_health(
    spark: SparkSession, topic: str, table: str, checkpoint: str, live: bool = False
) -> DataFrame:
    """Maintain ingestion metrics per arrival hour: volume, invalid messages, zero prices and delayed messages.

    The state holds only one entry per hour, so no watermark is needed and every message is counted.
    """
    health_metrics = (
        decode_quotes(open_topic(topic).stream(spark), PRICE_FIELDS)
        .groupBy(window_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
            count_if(col("ts").isNull()).alias("undated"),
            count_if(is_valid_tick()).alias("good"),
            count_if(col("price") == 0).alias("zero_prices"),
            count_if(col("received_at") > add_seconds("ts", DELAY_SECONDS)).alias(
                "delayed"
            ),
        )
    )
    return _maintain_view(health_metrics, ["hour_start"], table, checkpoint, live)
