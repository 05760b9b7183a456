"""The wire format of the quote topic: encoding, decoding and validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lower,
    regexp_replace,
    struct,
    to_json,
    unix_seconds,
    when,
)

from quotemill.functions import json_values
from quotemill.functions.binding import with_pushdown_barrier
from quotemill.functions.numbers import is_positive
from quotemill.functions.time import parse_local_timestamp, format_utc_timestamp
from quotemill.operators.prices import is_valid_tick

# The nine fields of a quote and the JSON keys they are read from, in order of precedence.
# Messages are written with the last key of each field.
MESSAGE_KEYS = {
    "symbol": ("symbol",),
    "logo": ("logo",),
    "price": ("price",),
    "variation_1h": ("variation_1h",),
    "variation_24h": ("variation_24h",),
    "variation_7d": ("variation_7d",),
    "market_cap": ("capitalisation_boursiere", "Capitalisation boursière"),
    "volume": ("volume",),
    "ts": ("timestamp",),
}
QUOTE_FIELDS = tuple(MESSAGE_KEYS)
PRICE_FIELDS = ("symbol", "ts", "price")
ARRIVAL_ORDER = ("received_at", "message_id")
_TEXT_FIELDS = ("symbol", "logo", "ts")

# `to_json` quotes non-finite numbers, so they would otherwise be decoded as strings.
_QUOTED_NON_FINITE = r'(?<!"symbol"|"logo"):"(NaN|-?Infinity)"'


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Serialise the nine quote fields of each row to a JSON message in the `value` column."""
    json_fields = [
        (format_utc_timestamp(f) if f == "ts" else col(f)).alias(keys[-1])
        for f, keys in MESSAGE_KEYS.items()
    ]
    message = to_json(struct(*json_fields), {"ignoreNullFields": "false"})
    return quotes.select(
        regexp_replace(message, _QUOTED_NON_FINITE, ":$1").alias("value")
    )


def _raw_field_value(field: str) -> Column:
    return coalesce(*[col("_object")[key] for key in MESSAGE_KEYS[field]])


@cache
def _parse_payload(*fields: str) -> Column:
    key_types = {
        key: "string" if field in _TEXT_FIELDS else "double"
        for field in fields
        for key in MESSAGE_KEYS[field]
    }
    return json_values.parse_json_object(col("payload"), key_types)


def _with_fields(messages: DataFrame, fields: dict[str, Column]) -> DataFrame:
    columns = [
        col("_object").isNotNull().alias("is_object"),
        *[c.alias(name) for name, c in fields.items()],
    ]
    return messages.withColumn("_object", _parse_payload(*fields)).select(
        *messages.columns, with_pushdown_barrier(*columns)
    )


def extract_raw_fields(
    messages: DataFrame, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Add the requested fields without normalising them: `symbol` keeps its case and `ts` stays a string."""
    return _with_fields(messages, {field: _raw_field_value(field) for field in fields})


def decode_quotes(
    messages: DataFrame, fields: Sequence[str] = QUOTE_FIELDS, time_zone: str = "UTC"
) -> DataFrame:
    """Add the requested quote fields and `is_object` to each message. Supports batch and streaming input.

    Malformed payloads never raise. Anything but a complete JSON object yields null for every field; a missing
    key or a non-numeric value in a numeric field yields null for that field only. Symbols are lower-cased, and
    timestamps are parsed as local time in `time_zone`. Only the requested fields are parsed.
    """
    values = {field: _raw_field_value(field) for field in fields}
    if "symbol" in values:
        values["symbol"] = lower(values["symbol"])
    if "ts" in values:
        values["ts"] = parse_local_timestamp(values["ts"], time_zone)
    return _with_fields(messages, values)


def timestamped_quotes(
    messages: DataFrame, fields: Sequence[str] = PRICE_FIELDS
) -> DataFrame:
    """Return `message_id`, `received_at` and the requested fields for quotes with a valid timestamp."""
    return (
        decode_quotes(messages, fields)
        .filter(col("ts").isNotNull())
        .select("message_id", "received_at", *fields)
    )


def good_quotes(messages: DataFrame, *more_fields: str) -> DataFrame:
    """Return the decoded quotes that have a symbol, a timestamp and a valid price."""
    return timestamped_quotes(messages, (*PRICE_FIELDS, *more_fields)).filter(
        is_valid_tick()
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode each message and add its first rejection `reason`, which is null for a valid quote."""
    reason = (
        when(~col("is_object"), "not_json_object")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(col("symbol").isNull(), "no_symbol")
        .when(col("price").isNull(), "no_price")
        .when(~is_positive("price"), "bad_price")
    )
    return decode_quotes(messages).withColumn("reason", reason)


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, and flag the keys that the decoder recognises."""
    known_keys = [key for keys in MESSAGE_KEYS.values() for key in keys]
    return (
        messages.select(
            "received_at", explode(json_values.parse_json_members(col("payload")))
        )
        .groupBy(
            col("key").alias("field"),
            json_values.json_type_of(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("known", col("field").isin(known_keys))
    )


def timestamps_to_utc(messages: DataFrame, time_zone: str) -> DataFrame:
    """Convert message timestamps from the collector's `time_zone` to UTC strings and epoch seconds."""
    return (
        decode_quotes(messages, ["ts"], time_zone)
        .filter(col("ts").isNotNull())
        .select(
            "message_id",
            format_utc_timestamp("ts").alias("utc_text"),
            unix_seconds("ts").alias("epoch_seconds"),
        )
    )
