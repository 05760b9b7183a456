"""Jobs that maintain the raw price store.

Each writes a raw price table. Use the same input and output path to update a table in place, such as the one the
consumer writes to. The consumer must be stopped while the job runs, and resumes from its checkpoint afterwards.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_add, xxhash64

from quotemill.functions.time import timestamp_literal, add_seconds, window_start
from quotemill.operators.messages import good_quotes
from quotemill.operators.ordering import with_running_aggregates, total
from quotemill.operators.prices import (
    TOTAL_COLUMNS,
    daily_totals,
    is_valid_tick,
    mean_price,
    missing_quotes,
    deduplicate_ticks,
    with_pruning_columns,
)
from quotemill.sources.datasets import PRICE_TICKS, PRICES
from quotemill.sources.scratch import materialize
from quotemill.sources.store import price_table
from quotemill.sources.tables import Table
from quotemill.sources.topics import open_topic
from quotemill.timeframes import CALENDAR_TIMEFRAMES, DAY

# The consumer uses message ids as tick ids. Merged tick ids start above this offset to avoid collisions.
_MERGED_ID_OFFSET = 3 << 61


def _get_lineage_id(spark: SparkSession, ticks: str) -> str:
    """Return the lineage id, which is stable across appends, merges and deduplication but changes on expiry."""
    source = Table(spark, ticks)
    return source.version.lineage or source.location.path


def _write_prices(prices: DataFrame, path: str, lineage_id: str) -> DataFrame:
    table = price_table(prices.sparkSession, path)
    return table.replace(with_pruning_columns(prices), lineage_id).drop(
        *PRICES.prune_by
    )


def merge_topic(spark: SparkSession, ticks: str, topic: str, merged: str) -> DataFrame:
    """Write the existing ticks plus any valid topic quotes missing from them. Returns the inserted quotes.

    New ticks get ids above the existing maximum, in message order, falling back to hashed ids on overflow.
    """
    existing_ticks = PRICE_TICKS.read(spark, ticks)
    quotes = materialize(good_quotes(open_topic(topic).read(spark)).drop("received_at"))
    inserted = materialize(missing_quotes(existing_ticks, quotes))
    last_id = greatest(
        existing_ticks.agg(F.max("tick_id")).scalar(), lit(_MERGED_ID_OFFSET)
    )
    numbered = with_running_aggregates(
        inserted, [], ["first_message_id"], number=total(lit(1))
    )
    new_id = coalesce(try_add(last_id, "number"), xxhash64(*inserted.columns))
    new_ticks = numbered.withColumn("tick_id", new_id).select(*existing_ticks.columns)
    _write_prices(
        existing_ticks.union(new_ticks), merged, _get_lineage_id(spark, ticks)
    )
    return inserted


def dedupe(spark: SparkSession, ticks: str, cleaned: str, quarantine: str) -> DataFrame:
    """Deduplicate valid ticks by symbol and timestamp, and quarantine invalid ticks."""
    existing_ticks = PRICE_TICKS.read(spark, ticks)
    Table(spark, quarantine).replace(existing_ticks.filter(~is_valid_tick()))
    return _write_prices(
        deduplicate_ticks(existing_ticks), cleaned, _get_lineage_id(spark, ticks)
    )


def expire(
    spark: SparkSession,
    ticks: str,
    archive: str,
    retained: str,
    now: datetime | None = None,
) -> DataFrame:
    """Archive the days before the longest look-back window as daily bars, and retain the remaining ticks.

    The archive is written first, so an interrupted run loses no data. Each aggregate records its source lineage id.
    While the input keeps that lineage, even after appends, a rerun overwrites those aggregates. The retained ticks
    start a new lineage, so late-arriving ticks add to their day's totals. Returns the full archive.
    """
    existing_ticks = PRICE_TICKS.read(spark, ticks)
    cutoff = window_start(
        add_seconds(
            timestamp_literal(now),
            -max(timeframe.look_back for timeframe in CALENDAR_TIMEFRAMES),
        ),
        DAY,
    )
    lineage_id = _get_lineage_id(spark, ticks)
    archive_table = Table(spark, archive)
    totals = daily_totals(existing_ticks.filter(col("ts") < cutoff)).withColumn(
        "origin", lit(lineage_id)
    )
    archived = archive_table.replace(
        totals.union(archive_table.read().filter(col("origin") != lineage_id))
        if archive_table.exists()
        else totals
    )
    _write_prices(
        existing_ticks.filter(col("ts").isNull() | (col("ts") >= cutoff)),
        retained,
        uuid.uuid4().hex,
    )
    return (
        archived.groupBy("symbol", "day")
        .agg(*[F.sum(col_name).alias(col_name) for col_name in TOTAL_COLUMNS])
        .select(
            "symbol", "day", "ticks", "price_count", mean_price().alias("avg_price")
        )
    )
