"""Match each request to the messages the topic received before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    zeroifnull,
)

from quotemill.functions.time import millis_between, lookup_by_timeframe, add_seconds
from quotemill.operators.joins import skew_join
from quotemill.operators.messages import ARRIVAL_ORDER, PRICE_FIELDS, decode_quotes
from quotemill.operators.ordering import (
    as_of_aggregate,
    greatest,
    least,
    with_running_aggregates,
    total,
)
from quotemill.sources.scratch import materialize

# Number of raw messages to return for a live request, by timeframe.
LIVE_MESSAGE_COUNTS = {"10s": 10, "1min": 60}


def get_as_of_prices(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each request's symbol among those received by the request time, with its age."""
    as_of_df = as_of_aggregate(
        requests.select("request_id", "requested_at", "symbol"),
        col("requested_at"),
        materialize(quotes),
        col("received_at"),
        ["symbol"],
        quote=greatest(struct("ts", "message_id", "price")),
    )
    return as_of_df.select(
        "request_id",
        "quote.message_id",
        col("quote.ts").alias("quote_ts"),
        "quote.price",
        millis_between("quote.ts", "requested_at").alias("age_ms"),
    )


def get_next_quotes(
    requests: DataFrame, quotes: DataFrame, wait_seconds: int, *extra_cols: str
) -> DataFrame:
    """Return the first quote for each request's symbol received within `wait_seconds`, if any, with `extra_cols`."""
    next_quotes_df = as_of_aggregate(
        requests,
        -unix_micros("requested_at"),
        quotes,
        -unix_micros("received_at"),
        ["symbol"],
        quote=least(struct(*ARRIVAL_ORDER, "price", *extra_cols)),
    )
    return next_quotes_df.filter(
        col("quote.received_at") <= add_seconds("requested_at", wait_seconds)
    ).select(
        *requests.columns,
        "quote.message_id",
        "quote.price",
        millis_between("requested_at", "quote.received_at").alias("wait_ms"),
        *[f"quote.{col_name}" for col_name in extra_cols],
    )


def get_next_messages(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the next N messages the topic received after each live request, regardless of their content.

    Messages get a sequence number in arrival order, and each request gets the count of messages that
    preceded it, so the lookup reduces to an equi-join on the next N sequence numbers.
    """
    live_requests = requests.select(
        "request_id",
        "requested_at",
        lookup_by_timeframe(LIVE_MESSAGE_COUNTS).alias("wanted"),
    ).dropna()
    quotes = materialize(
        decode_quotes(messages, PRICE_FIELDS).select(*ARRIVAL_ORDER, *PRICE_FIELDS)
    )
    numbered_quotes = with_running_aggregates(
        quotes, [], ARRIVAL_ORDER, number=total(lit(1))
    ).drop("received_at")
    request_positions = (
        as_of_aggregate(
            live_requests,
            col("requested_at"),
            quotes.select(*ARRIVAL_ORDER),
            col("received_at"),
            seen=total(lit(1)),
        )
        .withColumn("position", explode(sequence(lit(1), "wanted")))
        .select(
            "request_id",
            "position",
            (zeroifnull("seen") + col("position")).alias("number"),
        )
    )
    return skew_join(request_positions, numbered_quotes, ["number"]).drop("number")
