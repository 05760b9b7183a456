"""Queries over the append-only log of bar updates written by a consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from quotemill.functions.numbers import pair_sort_key
from quotemill.functions.time import seconds_between, add_seconds, window_seconds
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.ordering import FrameBounds, greatest, with_running_aggregates


def _flatten_window(bar_log: DataFrame) -> DataFrame:
    """Flatten the `time_window` struct into `window_start` and `window_end`."""
    bounds = {
        "window_start": col("time_window.start_ts"),
        "window_end": col("time_window.end_ts"),
    }
    return bar_log.withColumns(bounds).drop("time_window")


def latest_bars(bar_log: DataFrame) -> DataFrame:
    """Return the latest version of each bar, by highest `batch_id` and then highest `entry_id`.

    Filters on timeframe, symbol and window are still pushed down to the Parquet scan.
    """
    return (
        _flatten_window(bar_log)
        .groupBy(*BAR_KEY, "window_end")
        .agg(
            max_by("avg_price", pair_sort_key(col("batch_id"), col("entry_id"))).alias(
                "avg_price"
            ),
            F.max("batch_id").alias("batch_id"),
            count("*").alias("versions"),
        )
    )


def bar_gaps(bar_log: DataFrame) -> DataFrame:
    """Find ranges of missing windows between the first and last logged bar of each symbol and timeframe."""
    entries = _flatten_window(bar_log).filter(col("symbol").isNotNull())
    previous_start = greatest(col("window_start"), FrameBounds.BEFORE)
    with_previous = with_running_aggregates(
        entries,
        ["symbol", "timeframe"],
        ["window_start", "entry_id"],
        previous_start=previous_start,
    )
    missing_bars = (
        seconds_between("previous_start", "window_start") / window_seconds()
    ).cast("long") - 1
    return with_previous.select(
        "timeframe",
        "symbol",
        add_seconds("previous_start", window_seconds()).alias("gap_start"),
        col("window_start").alias("gap_end"),
        missing_bars.alias("missing_bars"),
    ).filter(col("missing_bars") > 0)


def replayed_batches(bar_log: DataFrame) -> DataFrame:
    """Find micro-batches that logged duplicate bars, and count the bars with conflicting prices."""
    entry_count = count("*")
    has_conflict = (F.min("avg_price") != F.max("avg_price")) | count(
        "avg_price"
    ).between(1, entry_count - 1)
    return (
        _flatten_window(bar_log)
        .groupBy(*BAR_KEY, "batch_id")
        .agg((entry_count > 1).alias("repeated"), has_conflict.alias("conflicting"))
        .groupBy("timeframe", "batch_id")
        .agg(
            count("*").alias("bars"),
            count_if("repeated").alias("repeated_bars"),
            count_if("conflicting").alias("conflicting_bars"),
        )
        .filter(col("repeated_bars") > 0)
    )
