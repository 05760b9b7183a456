"""The request log of the history service: validation, usage and response metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
    zeroifnull,
)

from quotemill.functions.time import (
    in_timeframes,
    lookup_by_timeframe,
    add_seconds,
    utc_day,
)
from quotemill.timeframes import DEFAULT_TIMEFRAME, INVALID_TIMEFRAME, TIMEFRAMES

ACCEPTED, REFUSED = 200, 400


def validate_requests(request_log: DataFrame) -> DataFrame:
    """Add each request's `status`, with an `error` if invalid or the `source` and `lower_bound` to query if valid."""
    is_valid = in_timeframes(TIMEFRAMES.values())
    look_back = lookup_by_timeframe(
        {name: t.look_back for name, t in TIMEFRAMES.items()}
    )
    return request_log.withColumns(
        {
            "symbol": lower("symbol"),
            "timeframe": coalesce("timeframe", lit(DEFAULT_TIMEFRAME)),
        }
    ).withColumns(
        {
            "status": when(is_valid, ACCEPTED).otherwise(REFUSED),
            "error": when(~is_valid, INVALID_TIMEFRAME),
            "source": lookup_by_timeframe(
                {name: t.table for name, t in TIMEFRAMES.items()}
            ),
            "lower_bound": add_seconds("requested_at", -look_back),
        }
    )


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Drop duplicate log entries and validate the remaining requests."""
    return validate_requests(request_log.distinct())


def valid_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests that passed validation."""
    return requests.filter(col("status") == ACCEPTED)


def popular_histories(request_log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the (symbol, timeframe) pairs that account for at least `min_share` of the valid log entries.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch would.
    """
    counts = (
        valid_requests(validate_requests(request_log))
        .groupBy("symbol", "timeframe")
        .agg(count("*").alias("requests"))
    )
    return counts.filter(
        col("requests") / counts.agg(F.sum("requests")).scalar() >= min_share
    )


def response_stats(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the valid request count, empty response count and mean number of points per day and timeframe."""
    point_counts = responses.groupBy("request_id").agg(count("*").alias("points"))
    return (
        valid_requests(requests)
        .join(point_counts, "request_id", "left")
        .groupBy(utc_day("requested_at").alias("day"), "timeframe")
        .agg(
            count("*").alias("requests"),
            count_if(col("points").isNull()).alias("empty_answers"),
            avg(zeroifnull("points")).alias("mean_points"),
        )
    )
