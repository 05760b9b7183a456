"""Closing prices and returns: the input series for indicators, market metrics and models.

Ticks are reduced to closes before the shuffle. A symbol then has at most one row per hour or day, regardless
of polling frequency, so its whole series safely fits in one window partition or task.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_sub, lag, log, max_by, when

from quotemill.functions.numbers import is_positive
from quotemill.functions.time import time_sort_key, utc_day, window_start
from quotemill.operators.prices import valid_ticks
from quotemill.timeframes import HOUR

# Models clip log returns to this magnitude so that a misparsed price cannot dominate the fit.
RETURN_LIMIT = 0.5


def _closes(ticks: DataFrame, period: Column) -> DataFrame:
    return (
        valid_ticks(ticks)
        .groupBy("symbol", period)
        .agg(max_by("price", time_sort_key("tick_id")).alias("close"))
    )


def hourly_closes(ticks: DataFrame) -> DataFrame:
    """Return the `close` per `symbol` and `hour_start`: the last valid price by timestamp, then tick ID."""
    return _closes(ticks, window_start("ts", HOUR).alias("hour_start"))


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the `close` per `symbol` and UTC `day`: the last valid price by timestamp, then tick ID."""
    return _closes(ticks, utc_day("ts").alias("day"))


def previous_day_value(col_name: str) -> Column:
    """Return the symbol's `col_name` value on the previous calendar day, or null if that day has no row."""
    window_spec = Window.partitionBy("symbol").orderBy("day")
    return when(
        lag("day").over(window_spec) == date_sub("day", 1),
        lag(col_name).over(window_spec),
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add `previous_close`, `ratio` and `log_return` to daily closes, dropping rows with no previous-day close."""
    fallback_log_return = log("close") - log("previous_close")
    return (
        closes.withColumn("previous_close", previous_day_value("close"))
        .filter(col("previous_close").isNotNull())
        .withColumn("ratio", col("close") / col("previous_close"))
        .withColumn(
            "log_return",
            when(is_positive("ratio"), log("ratio")).otherwise(fallback_log_return),
        )
    )


def apply_per_symbol(
    series: DataFrame, time_col: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each symbol's hourly or daily series, sorted by `time_col`.

    Use this for recurrences that window functions cannot express.
    """

    def sort_and_apply(table: pa.Table) -> pa.Table:
        # Spark passes timestamps in the session time zone but requires UTC in the returned table.
        fields = [
            (
                f.with_type(pa.timestamp("us", "UTC"))
                if pa.types.is_timestamp(f.type)
                else f
            )
            for f in table.schema
        ]
        return func(table.cast(pa.schema(fields)).sort_by(time_col))

    return series.groupBy("symbol").applyInArrow(sort_and_apply, schema)
