"""Jobs that build and maintain the bar tables of a serving store."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from quotemill.functions.time import (
    in_weeks,
    timestamp_literal,
    week_start,
    window_index,
    window_start,
)
from quotemill.operators.bar_log import latest_bars
from quotemill.operators.bars import (
    BAR_COLUMNS,
    merge_incremental_bars,
    classify_upsert_actions,
    price_bars,
    price_totals,
    roll_up,
)
from quotemill.operators.messages import timestamped_quotes
from quotemill.operators.prices import lowercase_symbols
from quotemill.session import sized_for
from quotemill.sources.datasets import BAR_LOG, PRICES
from quotemill.sources.scratch import materialize, scratch_scope
from quotemill.sources.store import BarStore
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import open_topic
from quotemill.timeframes import COARSE_TIMEFRAMES, WEEK

log = logging.getLogger(__name__)

_WEEKLY_LOADS = "weekly-loads"
_REFRESHED_BARS_SCHEMA = (
    "timeframe string, symbol string, window_start timestamp, window_end timestamp, avg_price double, "
    "price_count bigint, price_sum double, loads bigint"
)


def backfill(spark: SparkSession, prices: str, store: str) -> DataFrame:
    """Rebuild all eight bar tables from the full raw price history."""
    ticks = lowercase_symbols(PRICES.read(spark, prices))
    row_count = ticks.count()
    with sized_for(spark, row_count):
        return BarStore(spark, store).replace(
            price_bars(ticks, expected_rows=row_count).drop("price_sum")
        )


def compact_log(spark: SparkSession, bar_log: str, store: str) -> DataFrame:
    """Overwrite all eight bar tables with the latest version of each bar in a bar update log."""
    return BarStore(spark, store).replace(latest_bars(BAR_LOG.read(spark, bar_log)))


def upsert_topic(spark: SparkSession, topic: str, store: str) -> DataFrame:
    """Aggregate all messages into bars and upsert them, preserving bars that the topic does not cover.

    Returns the merged bars, each labelled with its upsert action.
    """
    bar_store = BarStore(spark, store)
    messages = open_topic(topic).read(spark)
    row_count = messages.count()
    incoming_bars = price_bars(
        timestamped_quotes(messages), expected_rows=row_count
    ).select(*BAR_COLUMNS)
    existing_bars = bar_store.read() if bar_store.exists() else incoming_bars.limit(0)
    with sized_for(spark, row_count):
        return classify_upsert_actions(existing_bars, bar_store.upsert(incoming_bars))


def _pending_messages(
    messages: DataFrame, last_week: int | None, until: datetime | None
) -> DataFrame:
    """Return messages from completed weeks after `last_week`, using filters that push down to Parquet."""
    completed = messages.filter(
        col("received_at") < window_start(timestamp_literal(until), WEEK)
    )
    return (
        completed
        if last_week is None
        else completed.filter(
            col("received_at") >= timestamp_literal(week_start(last_week + 1))
        )
    )


def refresh(
    spark: SparkSession, topic: str, store: str, until: datetime | None = None
) -> list[str]:
    """Incrementally merge each weekly load of messages into the hourly, daily and weekly bars exactly once.

    Loads are grouped by arrival time and applied oldest first, so late quotes are always included. The store records
    the last applied load; later ones are decoded in one pass and merged sequentially, each against only the stored
    bars for the weeks its quotes span. A week that has not ended by `until` (default: now) may still receive
    messages and is deferred to a later run. Returns the names of the loads applied in this run.
    """
    bar_store = BarStore(spark, store, COARSE_TIMEFRAMES)
    bar_store.create(StructType.fromDDL(_REFRESHED_BARS_SCHEMA))
    if any(
        "price_sum" not in table.schema.names for table in bar_store.tables.values()
    ):
        raise ValueError(
            f"The bars at {store} have no totals to fold loads into; give this job a store of its own"
        )
    quotes = timestamped_quotes(
        _pending_messages(
            open_topic(topic).read(spark), bar_store.last_batch(_WEEKLY_LOADS), until
        )
    )
    applied_loads = []
    with scratch_scope(spark):
        totals = materialize(
            price_totals(
                quotes,
                COARSE_TIMEFRAMES,
                window_index("received_at", WEEK).alias("load"),
            )
        )
        week_index = window_index("window_start", WEEK)
        load_stats = totals.groupBy("load").agg(
            F.min(week_index), F.max(week_index), count("*")
        )
        for load_id, first_week, last_week, row_count in sorted(load_stats.collect()):
            existing_bars = bar_store.read().filter(
                in_weeks("window_start", first_week, last_week)
            )
            incoming_bars = roll_up(
                totals.filter(col("load") == load_id), COARSE_TIMEFRAMES, row_count
            )
            bar_store.upsert(
                merge_incremental_bars(existing_bars, incoming_bars),
                BatchId(_WEEKLY_LOADS, load_id),
            )
            applied_loads.append(f"week-of-{week_start(load_id).date()}")
            log.info("Applied load %s", applied_loads[-1])
    return applied_loads
