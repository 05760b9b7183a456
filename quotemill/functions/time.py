"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    left,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from quotemill.functions.numbers import pair_sort_key
from quotemill.timeframes import (
    DAY,
    FIXED_TIMEFRAMES,
    WEEK,
    CalendarTimeframe,
    FixedTimeframe,
)

MICROS_PER_SECOND = 1_000_000

# Local timestamps use the format yyyy-MM-dd HH:mm:ss.
_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_literal(dt: datetime | None) -> Column:
    """Create a timestamp literal. None means the current time, and naive datetimes are treated as UTC."""
    dt = dt or datetime.now(timezone.utc)
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def window_index(ts: Column | str, seconds: Column | int) -> Column:
    """Return the index of the tumbling window containing `ts`, counted from the epoch."""
    return floor(unix_seconds(ts) / seconds)


def window_start(ts: Column | str, seconds: Column | int) -> Column:
    """Return the start of the window containing `ts`. Windows are epoch-aligned, so weeks start on Thursday."""
    return timestamp_seconds(window_index(ts, seconds) * seconds)


def week_start(week_index: int) -> datetime:
    """Return the start of the week with the given `window_index`."""
    return datetime(1970, 1, 1) + timedelta(weeks=week_index)


def in_weeks(ts: str, first_week: int, last_week: int) -> Column:
    """Check whether `ts` is in an inclusive range of week indexes. Supports Parquet predicate pushdown."""
    start, end = (
        timestamp_seconds(lit(week_index * WEEK))
        for week_index in (first_week, last_week + 1)
    )
    return (col(ts) >= start) & (col(ts) < end)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_day(ts), "month")


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to `ts`, unaffected by DST transitions."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def time_sort_key(tie_breaker: str) -> Column:
    """Build a sort key that orders rows by `ts`, then by the `tie_breaker` id column."""
    return pair_sort_key(unix_micros("ts"), col(tie_breaker))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed milliseconds, rounded down."""
    return unix_millis(timestamp_micros(micros_between(start, end)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as a UTC string, truncated to whole seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + expr("INTERVAL '1' SECOND") * unix_seconds(ts)).cast("string")


def parse_local_timestamp(text: Column, zone: str = "UTC") -> Column:
    """Parse `text` as a local timestamp in `zone`; null if it is malformed or not a valid date and time.

    A time in a DST gap uses the offset before the transition. An ambiguous time in a DST overlap resolves to the
    earlier instant.
    """
    suffix = "Z" if zone == "UTC" else f" {ZoneInfo(zone).key}"
    return when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN),
        concat(text, lit(suffix)).try_cast("timestamp"),
    )


def date_label(day: Column, length: Column | int) -> Column:
    """Return the first `length` characters of an ISO date: 4 for yyyy, 7 for yyyy-MM."""
    return left(day.cast("string"), lit(length))


def _case_lookup(col_name: str, mapping: Mapping[int | str, int | str]) -> Column:
    cases = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())
    return expr(f"CASE {col_name} {cases} END")


def lookup_by_timeframe(mapping: Mapping[str, int | str]) -> Column:
    """Look up the `timeframe` column in `mapping`; null for unmapped names."""
    return _case_lookup("timeframe", mapping)


def window_seconds() -> Column:
    """Return the window duration in seconds for the fixed timeframe in the `timeframe` column."""
    return lookup_by_timeframe(
        {timeframe.name: timeframe.seconds for timeframe in FIXED_TIMEFRAMES}
    )


def timeframe_name() -> Column:
    """Return the fixed `timeframe` name for the window duration in the `seconds` column."""
    return _case_lookup(
        "seconds", {timeframe.seconds: timeframe.name for timeframe in FIXED_TIMEFRAMES}
    ).alias("timeframe")


def in_timeframes(timeframes: Iterable[FixedTimeframe | CalendarTimeframe]) -> Column:
    """Check whether the `timeframe` column matches one of `timeframes`."""
    return col("timeframe").isin([timeframe.name for timeframe in timeframes])
