"""Data quality checks for raw prices: zeros, outages, stale feeds and spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    when,
)

from quotemill.functions.numbers import is_finite
from quotemill.functions.time import seconds_between, add_seconds, utc_day, window_index
from quotemill.operators.joins import skew_join
from quotemill.operators.medians import exact_medians
from quotemill.operators.prices import (
    TICK_ORDER,
    valid_ticks,
    ticks_with_symbol_and_time,
)
from quotemill.operators.slicing import with_slices
from quotemill.sources.scratch import materialize
from quotemill.timeframes import DAY, WEEK


def zero_bias(ticks: DataFrame) -> DataFrame:
    """Average the finite prices with and without zeros, for each symbol and day that has a zero price."""
    return (
        ticks_with_symbol_and_time(ticks.filter(is_finite("price")))
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("prices"),
            count_if(col("price") == 0).alias("zeros"),
            avg("price").alias("avg_with_zeros"),
            avg(when(col("price") != 0, col("price"))).alias("avg_without_zeros"),
        )
        .filter(col("zeros") > 0)
    )


def outages(ticks: DataFrame, max_gap_seconds: int = DAY) -> DataFrame:
    """Find gaps longer than `max_gap_seconds` in each symbol's ticks.

    An ongoing gap has a null `next_seen` and is measured up to the latest tick of any symbol. An outage cannot
    fit within a window of `max_gap_seconds`, so only the first and last tick of each window are shuffled.
    """
    windows = materialize(
        ticks_with_symbol_and_time(ticks)
        .groupBy("symbol", window_index("ts", max_gap_seconds).alias("window"))
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    latest_ts = windows.agg(F.max("last_seen")).scalar()
    return (
        windows.withColumn(
            "next_seen",
            lead("first_seen").over(Window.partitionBy("symbol").orderBy("first_seen")),
        )
        .withColumn("until", coalesce("next_seen", latest_ts))
        .filter(col("until") > add_seconds("last_seen", max_gap_seconds))
        .select(
            "symbol",
            "last_seen",
            "next_seen",
            seconds_between("last_seen", "until").alias("gap_seconds"),
        )
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame, group_cols: list[str], meets_min_length: Column
) -> DataFrame:
    """Merge adjacent runs with the same price within each group.

    Only a group's first and last run can be extended by a later merge, so interior runs are dropped
    unless they satisfy `meets_min_length`. Every run after the first in its group is flagged `parted`,
    so that it is not merged with an earlier run once the runs between them have been dropped.
    """
    window = Window.partitionBy(*group_cols).orderBy("run_start", "first_tick_id")
    price = col("price")
    prev_price = col("before")
    next_price = col("after")
    is_run_start = col("parted") | ~price.eqNullSafe(prev_price)
    is_boundary = prev_price.isNull() | next_price.isNull()
    return (
        partial_runs.withColumns(
            {"before": lag(price).over(window), "after": lead(price).over(window)}
        )
        .filter(
            is_boundary
            | (price == prev_price)
            | (price == next_price)
            | meets_min_length
        )
        .withColumn(
            "run",
            count_if(is_run_start).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*group_cols, "run", "price")
        .agg(
            F.max(when(is_run_start, col("first_tick_id"))).alias("first_tick_id"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("ticks").alias("ticks"),
            bool_or(is_boundary).alias("at_edge"),
        )
        .filter(col("at_edge") | meets_min_length)
        .withColumn("parted", col("run") > 1)
    )


def stale_price_runs(
    ticks: DataFrame, min_ticks: int = 5, min_seconds: int = 60
) -> DataFrame:
    """Find each symbol's runs of consecutive valid ticks with an unchanged price.

    Runs are first detected within each slice. Only a slice's first and last run are then merged across slices.
    """
    meets_min_length = (col("ticks") >= min_ticks) & (
        col("run_end") >= add_seconds("run_start", min_seconds)
    )
    single_tick_runs = with_slices(valid_ticks(ticks), ["symbol"], TICK_ORDER).select(
        "symbol",
        "slice",
        "price",
        col("tick_id").alias("first_tick_id"),
        col("ts").alias("run_start"),
        col("ts").alias("run_end"),
        lit(1).alias("ticks"),
        lit(False).alias("parted"),
    )
    slice_runs = materialize(
        _merge_adjacent_runs(
            single_tick_runs, ["symbol", "slice"], meets_min_length
        ).drop("slice")
    )
    boundary_runs = _merge_adjacent_runs(
        slice_runs.filter("at_edge"), ["symbol"], meets_min_length
    )
    runs = slice_runs.filter(~col("at_edge")).unionByName(boundary_runs)
    return runs.filter(meets_min_length).select(
        "first_tick_id", "symbol", "price", "run_start", "run_end", "ticks"
    )


def spikes(ticks: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find valid ticks priced more than `factor` times above or below their symbol's exact weekly median."""
    group_cols = ["symbol", "week"]
    weekly_ticks = valid_ticks(ticks).withColumn("week", window_index("ts", WEEK))
    medians = materialize(exact_medians(weekly_ticks, group_cols, "price"))
    return (
        skew_join(weekly_ticks, medians, group_cols)
        .filter(
            (col("price") > col("median") * factor)
            | (col("price") < col("median") / factor)
        )
        .select("tick_id", "symbol", "ts", "price", col("median").alias("median_price"))
    )
