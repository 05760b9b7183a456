"""Alerts for price jumps and silent feeds.

A per-key stateful function would process all of a symbol's quotes in a single task. Instead, jumps are detected
per micro-batch with a running aggregate, using a state table that holds each symbol's latest accepted quote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    max_by,
    session_window,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from quotemill.functions.time import timestamp_literal, time_sort_key
from quotemill.operators.messages import ARRIVAL_ORDER, good_quotes
from quotemill.operators.ordering import FrameBounds, least, with_running_aggregates
from quotemill.operators.watermarks import unshift_time, with_shifted_watermark
from quotemill.session import temporary_settings
from quotemill.sources.tables import BatchId, Table
from quotemill.sources.topics import open_topic
from quotemill.streaming.runner import StreamJob
from quotemill.timeframes import DAY

_ALERT_SCHEMA = "message_id bigint, symbol string, ts timestamp, previous_price double, price double, ratio double"
_STATE_SCHEMA = "symbol string, ts timestamp, price double"
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _latest_quote_sort_key() -> Column:
    """Return a sort key that puts the latest accepted quote first: newest event time, then earliest arrival."""
    return struct((-unix_micros("ts")).alias("age"), *ARRIVAL_ORDER, "ts", "price")


def detect_price_jumps(quotes: DataFrame, change: float) -> DataFrame:
    """Return accepted quotes whose relative price change from the previous accepted quote exceeds `change`.

    A quote is accepted if its event time is later than that of every earlier arrival for its symbol.
    """
    return (
        with_running_aggregates(
            quotes,
            ["symbol"],
            ARRIVAL_ORDER,
            previous=least(_latest_quote_sort_key(), FrameBounds.BEFORE),
        )
        .filter(col("ts") > col("previous.ts"))
        .select(
            "message_id",
            "symbol",
            "ts",
            col("previous.price").alias("previous_price"),
            "price",
        )
        .withColumn("ratio", col("price") / col("previous_price"))
        .filter(~col("ratio").between(1 - change, 1 + change))
    )


def latest_accepted_updates(quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest accepted quote, unless it came from the state table (null `message_id`)."""
    latest_quotes = quotes.groupBy("symbol").agg(
        F.min(_latest_quote_sort_key()).alias("last")
    )
    return latest_quotes.filter(col("last.message_id").isNotNull()).select(
        "symbol", "last.ts", "last.price"
    )


def raise_alerts(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    change: float = 0.05,
    live: bool = False,
) -> DataFrame:
    """Append exactly one alert for each price move above `change` between a symbol's quotes in arrival order."""
    with StreamJob(spark, checkpoint, live) as job:
        alerts = Table(spark, table).create(StructType.fromDDL(_ALERT_SCHEMA))
        state_table = Table(spark, f"{job.checkpoint}/last_quotes", ["symbol"]).create(
            StructType.fromDDL(_STATE_SCHEMA)
        )

        def process_batch(new_quotes: DataFrame, batch_id: BatchId) -> None:
            # State rows have null arrival columns, so they sort first.
            quotes = new_quotes.unionByName(
                state_table.read(), allowMissingColumns=True
            )
            alerts.add(detect_price_jumps(quotes, change), batch_id)
            # Update the state last so that an interrupted micro-batch is replayed against the same state.
            state_table.add(latest_accepted_updates(quotes), batch_id)

        job.process(
            "alerts", good_quotes(open_topic(topic).stream(spark)), process_batch
        )
    return alerts.read()


def _detect_silences(
    quotes: DataFrame, silence_seconds: int, use_wall_clock: bool
) -> DataFrame:
    """Return the last quote before each silence. A null-price heartbeat per micro-batch advances the watermark."""
    heartbeats = (
        quotes.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    heartbeat_ts = (
        current_timestamp() if use_wall_clock else timestamp_literal(datetime.min)
    )
    return (
        with_shifted_watermark(
            quotes.unionByName(
                heartbeats.select(heartbeat_ts.alias("ts")), allowMissingColumns=True
            ),
            "1 hour",
        )
        .groupBy("symbol", session_window("ts", f"{silence_seconds} seconds"))
        .agg(
            F.max("ts").alias("last_seen"),
            max_by("price", time_sort_key("message_id")).alias("last_price"),
        )
        .filter(col("last_price").isNotNull())
        .select("symbol", unshift_time("last_seen").alias("last_seen"), "last_price")
    )


def report_silences(
    spark: SparkSession,
    topic: str,
    archive: str,
    checkpoint: str,
    silence_seconds: int = DAY,
    live: bool = False,
) -> DataFrame:
    """Append exactly one alert to a Parquet archive whenever a symbol has no valid quote for `silence_seconds`.

    The watermark is the latest event time across all symbols, minus one hour for late data. A live job drains its
    backlog this way, then also advances the watermark by wall-clock time, so a total feed outage raises alerts.
    """
    for use_wall_clock in (False, True) if live else (False,):
        silences = _detect_silences(
            good_quotes(open_topic(topic).stream(spark)),
            silence_seconds,
            use_wall_clock,
        )
        with StreamJob(spark, checkpoint, use_wall_clock) as job, temporary_settings(
            spark, _LOCAL_SESSION_MERGE_SETTINGS
        ):
            job.start(
                "silences",
                silences.writeStream.format("parquet").option("path", archive),
            )
    return spark.read.schema(silences.schema).parquet(archive)
