"""Watermarks that support timestamps before the Unix epoch.

Spark's watermark starts at 1970, so earlier events are treated as late even in the first micro-batch. Event time
is therefore shifted forward until the year 1 falls after 1970, and shifted back after the aggregation. The offset
is a whole number of weeks, which keeps all windows aligned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from quotemill.functions.time import add_seconds
from quotemill.timeframes import WEEK

_SHIFT_SECONDS = 104_355 * WEEK


def with_shifted_watermark(df: DataFrame, delay_threshold: str) -> DataFrame:
    """Shift `ts` forward by 2,000 years and define a watermark on it."""
    return df.withColumn("ts", add_seconds("ts", _SHIFT_SECONDS)).withWatermark(
        "ts", delay_threshold
    )


def unshift_time(shifted_ts: Column | str) -> Column:
    """Undo the timestamp shift applied by `with_shifted_watermark`."""
    return add_seconds(shifted_ts, -_SHIFT_SECONDS)


def window_bounds() -> list[Column]:
    """Return the unshifted `window_start` and `window_end` of a `window` struct over shifted timestamps."""
    return [
        unshift_time("window.start").alias("window_start"),
        unshift_time("window.end").alias("window_end"),
    ]
