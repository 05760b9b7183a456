"""Price history service: single lookups, batch processing of request logs and precomputed responses.

The `bars` parameter accepts the path of either a serving store or a bar update log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.time import timestamp_literal
from quotemill.operators import history as histories
from quotemill.operators.answers import answer_requests
from quotemill.operators.bar_log import latest_bars
from quotemill.operators.requests import (
    REFUSED,
    valid_requests,
    deduplicate_requests,
    validate_requests,
)
from quotemill.sources.datasets import BAR_LOG, HISTORY_REQUESTS, PRICES
from quotemill.sources.files import Location
from quotemill.sources.scratch import materialize
from quotemill.sources.store import BarStore
from quotemill.sources.tables import Table
from quotemill.timeframes import FIXED_TIMEFRAMES, FixedTimeframe, get_timeframe


def read_bars(
    spark: SparkSession,
    bars: str,
    timeframes: Sequence[FixedTimeframe] = FIXED_TIMEFRAMES,
) -> DataFrame:
    """Read the current bars for `timeframes`. The result may also include other timeframes."""
    if (
        not Location(spark, bars).is_file()
        and (store := BarStore(spark, bars, timeframes)).exists()
    ):
        return store.read()
    return latest_bars(BAR_LOG.read(spark, bars))


def history(
    spark: SparkSession,
    bars: str,
    prices: str,
    symbol: str,
    timeframe: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return an asset's price history: (`date`, `price`) for fixed timeframes, (`day`, `price`) for calendar ones.

    An unknown timeframe is rejected before any data is read. An unknown symbol returns no rows.
    """
    resolved_timeframe = get_timeframe(timeframe)
    if isinstance(resolved_timeframe, FixedTimeframe):
        return histories.symbol_bar_history(
            read_bars(spark, bars, [resolved_timeframe]),
            symbol,
            resolved_timeframe,
            timestamp_literal(now),
        )
    return histories.symbol_calendar_history(
        PRICES.read(spark, prices), symbol, resolved_timeframe, timestamp_literal(now)
    )


def history_json(
    spark: SparkSession,
    bars: str,
    prices: str,
    symbol: str,
    timeframe: str | None = None,
    now: datetime | None = None,
) -> str:
    """Return an asset's price history as a JSON array for use as a web response body."""
    points = history(spark, bars, prices, symbol, timeframe, now)
    return histories.history_to_json(points, get_timeframe(timeframe)).first()["body"]


def serve(
    spark: SparkSession, requests: str, bars: str, prices: str, refused: str
) -> DataFrame:
    """Answer each valid logged request as of its request time, and write invalid ones with their errors to `refused`."""
    validated = materialize(
        deduplicate_requests(HISTORY_REQUESTS.read(spark, requests))
    )
    Table(spark, refused).replace(
        validated.filter(col("status") == REFUSED).drop("source", "lower_bound")
    )
    return answer_requests(
        validated, read_bars(spark, bars), PRICES.read(spark, prices)
    )


def publish_responses(
    spark: SparkSession,
    requests: str,
    bars: str,
    prices: str,
    responses: str,
    now: datetime | None = None,
) -> DataFrame:
    """Write the current JSON response for every (symbol, timeframe) pair that appears in a valid request."""
    requested = valid_requests(
        validate_requests(HISTORY_REQUESTS.read(spark, requests))
    )
    points = histories.all_histories(
        read_bars(spark, bars), PRICES.read(spark, prices), timestamp_literal(now)
    )
    return Table(spark, responses, ["symbol", "timeframe"]).replace(
        histories.json_responses(requested, points)
    )
