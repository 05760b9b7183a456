"""Sessionize quotes into polling sessions: periods in which a symbol was quoted without a gap.

Spark's session windows emit a session only after it closes, and shuffle all of a symbol's quotes to a single
task. Instead, each micro-batch is pre-aggregated to one partial session per symbol and gap-length window. These
are merged with nearby stored sessions using running aggregates that split hot symbols across tasks. Open
sessions are visible immediately, and late quotes are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from quotemill.functions.time import add_seconds, window_index
from quotemill.operators.messages import PRICE_FIELDS, good_quotes
from quotemill.operators.ordering import (
    FrameBounds,
    greatest,
    with_running_aggregates,
    time_bounds,
)
from quotemill.sources.layout import TableLayout
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import BatchId, Table
from quotemill.sources.topics import open_topic
from quotemill.streaming.runner import StreamJob

# A session merged into one that starts earlier remains in the table as a tombstone with 0 quotes.
_SESSION_SCHEMA = "symbol string, first_ts timestamp, last_ts timestamp, quotes bigint, price_sum double"


def partial_sessions(quotes: DataFrame, gap_seconds: int) -> DataFrame:
    """Build one partial session per symbol and `gap_seconds` window. Such a window cannot contain a session gap."""
    return (
        quotes.groupBy("symbol", window_index("ts", gap_seconds).alias("window"))
        .agg(F.min("ts"), F.max("ts"), count("*"), F.sum("price"))
        .drop("window")
        .toDF(*StructType.fromDDL(_SESSION_SCHEMA).names)
    )


def overlapping_sessions(
    sessions: Table, partials: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return stored sessions within `gap_seconds` of their symbol's time range in `partials`, filtered pre-shuffle.

    Sessions only grow, so if a row passes the filter, any newer version of it passes too.
    """
    since = add_seconds(F.min("first_ts"), -gap_seconds)
    until = add_seconds(F.max("last_ts"), gap_seconds)
    time_ranges = materialize(
        partials.groupBy(col("symbol").alias("own")).agg(
            since.alias("since"), until.alias("until")
        )
    )
    earliest, _ = time_bounds(time_ranges, "since")
    join_condition = expr("symbol = own AND last_ts >= since AND first_ts <= until")
    return _drop_tombstones(
        sessions.read(
            lambda df: df.filter(col("last_ts") >= earliest).join(
                time_ranges, join_condition, "semi"
            )
        )
    )


def session_upserts(
    stored_sessions: DataFrame, partials: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the upserts that merge `partials` into stored sessions: new and extended sessions, plus tombstones."""
    intervals = partials.withColumn("is_new", lit(True)).union(
        stored_sessions.withColumn("is_new", lit(False))
    )
    order_by = ["first_ts", "is_new"]
    with_prior_end = with_running_aggregates(
        materialize(intervals),
        ["symbol"],
        order_by,
        reach=greatest(col("last_ts"), FrameBounds.BEFORE),
    )
    is_session_start = coalesce(
        col("first_ts") > add_seconds("reach", gap_seconds), lit(True)
    )
    with_start_flag = materialize(with_prior_end.withColumn("opens", is_session_start))
    updated_sessions = (
        with_running_aggregates(
            with_start_flag,
            ["symbol"],
            order_by,
            start=greatest(when(col("opens"), col("first_ts"))),
        )
        .groupBy("symbol", "start")
        .agg(
            F.max("last_ts"),
            F.sum("quotes"),
            F.sum("price_sum"),
            bool_or("is_new").alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )
    superseded_sessions = with_start_flag.filter(~col("opens") & ~col("is_new"))
    tombstones = superseded_sessions.withColumns(
        {"quotes": lit(0), "price_sum": lit(None)}
    ).select(*partials.columns)
    return tombstones.union(updated_sessions)


def _drop_tombstones(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("quotes") > 0)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read the sessions from a table maintained by `track_sessions`."""
    sessions = _drop_tombstones(Table(spark, table).read())
    return sessions.withColumn("avg_price", try_divide("price_sum", "quotes")).drop(
        "price_sum"
    )


def track_sessions(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    gap_seconds: int = 60,
    live: bool = False,
) -> DataFrame:
    """Maintain per-symbol sessions of valid quotes. A gap longer than `gap_seconds` ends a session."""
    sessions = Table(
        spark, table, ["symbol", "first_ts"], TableLayout(sort_by=("last_ts", "symbol"))
    )
    sessions.create(StructType.fromDDL(_SESSION_SCHEMA))

    def merge_batch(quotes: DataFrame, batch_id: BatchId) -> None:
        partials = materialize(partial_sessions(quotes, gap_seconds))
        sessions.add(
            session_upserts(
                overlapping_sessions(sessions, partials, gap_seconds),
                partials,
                gap_seconds,
            ),
            batch_id,
        )

    with StreamJob(spark, checkpoint, live) as job:
        job.process(
            "sessions",
            good_quotes(open_topic(topic).stream(spark)).select(*PRICE_FIELDS),
            merge_batch,
        )
    return read_sessions(spark, table)
