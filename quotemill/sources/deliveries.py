"""Helpers for splitting an archive into batches by arrival time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.time import in_weeks, timestamp_literal, window_index
from quotemill.timeframes import WEEK


def split_by_arrival_week(df: DataFrame, arrival_col: str) -> list[DataFrame]:
    """Return one DataFrame per non-empty arrival week, oldest first."""
    weeks = df.select(window_index(arrival_col, WEEK)).distinct().collect()
    return [df.filter(in_weeks(arrival_col, week, week)) for (week,) in sorted(weeks)]


def split_at_arrival_time(
    df: DataFrame, arrival_col: str, cutoff: datetime
) -> list[DataFrame]:
    """Split `df` into rows that arrived before `cutoff` and rows that arrived at or after it."""
    is_before_cutoff = col(arrival_col) < timestamp_literal(cutoff)
    return [df.filter(is_before_cutoff), df.filter(~is_before_cutoff)]
