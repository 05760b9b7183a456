"""Push a symbol's next quote to each user who requested that symbol.

A stream-stream join would pair every request for a hot symbol with every quote in the following
minute, in a single task. Instead, the streams are unioned and each micro-batch is matched with an as-of join.
Each micro-batch is appended to a state table (`waiting`), whose directories are evicted once none of their
rows can still match.
"""

from __future__ import annotations

from functools import partial
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    lit,
    lower,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from quotemill.functions.time import MICROS_PER_SECOND, add_seconds
from quotemill.operators.arrivals import get_next_quotes
from quotemill.operators.messages import good_quotes
from quotemill.operators.ordering import time_bounds
from quotemill.sources.datasets import HISTORY_REQUESTS
from quotemill.sources.files import require_locations
from quotemill.sources.layout import TableLayout
from quotemill.sources.tables import BatchId, Table
from quotemill.sources.topics import open_topic
from quotemill.streaming.runner import StreamJob
from quotemill.timeframes import HOUR

_PUSH_SCHEMA = "request_id bigint, requested_at timestamp, symbol string, message_id bigint, price double, wait_ms bigint"


def _is_request() -> Column:
    return col("request_id").isNotNull()


def _eviction_watermark(
    waiting: Table, wait_seconds: int, lateness_seconds: int, idle_seconds: int | None
) -> Column:
    """Return the time before which no event can still match, or null while either stream has no event time."""
    micros = unix_micros("at")
    max_times = (
        waiting.read()
        .agg(F.max(when(_is_request(), micros)), F.max(when(~_is_request(), micros)))
        .first()
    )
    if idle_seconds is not None and (
        known_times := [ts for ts in max_times if ts is not None]
    ):
        idle_cutoff = max(known_times) - idle_seconds * MICROS_PER_SECOND
        max_times = [
            idle_cutoff if ts is None else max(ts, idle_cutoff) for ts in max_times
        ]
    request_time, quote_time = max_times
    if request_time is None or quote_time is None:
        return lit(None).cast("timestamp")
    return timestamp_micros(
        lit(
            min(request_time, quote_time - wait_seconds * MICROS_PER_SECOND)
            - lateness_seconds * MICROS_PER_SECOND
        )
    )


def _filter_unexpired(events: DataFrame, watermark: Column) -> DataFrame:
    return events.filter(watermark.isNull() | (col("at") >= watermark))


def _evict_expired_state(waiting: Table, watermark: Column) -> None:
    """Evict directories oldest first, stopping at the first one with a row at or after the watermark."""

    def has_expired(folder: tuple[str, int]) -> bool:
        events = waiting.spark.read.schema(waiting.schema).parquet(
            (waiting.location / folder[0]).path
        )
        return _filter_unexpired(events, watermark).isEmpty()

    retained_folders = dict(dropwhile(has_expired, waiting.version.folders.items()))
    if retained_folders != waiting.version.folders:
        waiting.publish(retained_folders, waiting.schema)


def changed_pushes(
    waiting: DataFrame, new_events: DataFrame, wait_seconds: int
) -> DataFrame:
    """Return pushes whose request or quote is in `new_events`. Only state rows near their time range are read."""
    min_ts, max_ts = time_bounds(new_events, "at")
    candidates = waiting.filter(
        col("at").between(
            add_seconds(min_ts, -wait_seconds), add_seconds(max_ts, wait_seconds)
        )
    )
    events = candidates.withColumn("is_new", lit(False)).union(
        new_events.withColumn("is_new", lit(True))
    )
    requests = (
        events.filter(_is_request())
        .groupBy("request_id", col("at").alias("requested_at"), "symbol")
        .agg(bool_and("is_new").alias("newly_asked"))
    )
    quotes = events.filter(~_is_request()).withColumnRenamed("at", "received_at")
    matched = get_next_quotes(requests, quotes, wait_seconds, "is_new")
    return matched.filter(col("newly_asked") | col("is_new")).drop(
        "newly_asked", "is_new"
    )


def push_quotes(
    spark: SparkSession,
    requests: str,
    topic: str,
    table: str,
    checkpoint: str,
    wait_seconds: int = 60,
    lateness_seconds: int = 60,
    idle_seconds: int = HOUR,
    live: bool = False,
) -> DataFrame:
    """Upsert one row per request with the first valid quote for its symbol received within `wait_seconds` of it.

    Each stream may deliver rows up to `lateness_seconds` behind its latest event time; such a quote replaces a
    later one that was already pushed. A live job drains its backlog first. After that, it stops waiting for
    a stream that lags the other by more than `idle_seconds`, which keeps the state bounded.
    """
    request_stream = HISTORY_REQUESTS.stream(spark, requests)
    request_stream = request_stream.select(
        "request_id", lower("symbol").alias("symbol"), col("requested_at").alias("at")
    )
    quote_stream = good_quotes(open_topic(topic).stream(spark))
    quote_stream = quote_stream.select(
        "message_id", "symbol", "price", col("received_at").alias("at")
    )
    events = request_stream.unionByName(quote_stream, allowMissingColumns=True)
    require_locations(table=table, checkpoint=checkpoint)
    pushes = Table(spark, table, ["request_id"]).create(
        StructType.fromDDL(_PUSH_SCHEMA)
    )
    waiting = Table(
        spark, f"{checkpoint}/waiting", layout=TableLayout(sort_by=("at",))
    ).create(events.schema)

    def process_batch(
        new_events: DataFrame, batch_id: BatchId, idle_timeout: int | None
    ) -> None:
        get_watermark = partial(
            _eviction_watermark, waiting, wait_seconds, lateness_seconds, idle_timeout
        )
        unexpired_events = _filter_unexpired(new_events, get_watermark())
        pushes.add(
            changed_pushes(waiting.read(), unexpired_events, wait_seconds), batch_id
        )
        # Update the state last so that an interrupted micro-batch is replayed against the same state.
        waiting.add(unexpired_events, batch_id)
        _evict_expired_state(waiting, get_watermark())

    for is_live_phase in (False, True) if live else (False,):
        with StreamJob(spark, checkpoint, is_live_phase) as job:
            job.process(
                "pushes",
                events,
                partial(
                    process_batch, idle_timeout=idle_seconds if is_live_phase else None
                ),
            )
    return pushes.read()
