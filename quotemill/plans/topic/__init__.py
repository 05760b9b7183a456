"""Queries over the messages in the quote topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from quotemill.jobs.topic import build_logo_dimension, screen_topic
from quotemill.operators import assets, audits, messages
from quotemill.plans.defaults import COLLECTOR_ZONE
from quotemill.sources.datasets import QUOTE_MESSAGES
from quotemill.sources.scratch import scratch_folder
from quotemill.sources.tables import Table


def parse_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed quote, with nulls for unparseable fields."""
    return messages.decode_quotes(QUOTE_MESSAGES.load(spark, data_dir)).select(
        "message_id", *messages.QUOTE_FIELDS
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid quotes and quarantined messages, and return the latter with rejection reasons."""
    quarantine_path = scratch_folder(spark, "quarantine")
    screen_topic(
        spark,
        QUOTE_MESSAGES.path(data_dir),
        scratch_folder(spark, "accepted"),
        quarantine_path,
    )
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return (
        Table(spark, quarantine_path)
        .read()
        .select("message_id", "received_at", "reason", payload_bytes)
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and value types that producers send, to detect schema drift."""
    return messages.profile_payload_fields(QUOTE_MESSAGES.load(spark, data_dir))


def late_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes and bars per symbol that are at risk under each timeframe's watermark delay."""
    return audits.late_quotes(QUOTE_MESSAGES.load(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of quote delivery latency, for tuning watermark delays."""
    return audits.delivery_lags(QUOTE_MESSAGES.load(spark, data_dir))


def message_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily message retry counts and delays, for sizing the deduplication window."""
    return audits.daily_retry_stats(QUOTE_MESSAGES.load(spark, data_dir))


def local_times_to_utc(
    spark: SparkSession, data_dir: str, zone: str = COLLECTOR_ZONE
) -> DataFrame:
    """Convert message timestamps from local time in `zone` to UTC."""
    return messages.timestamps_to_utc(QUOTE_MESSAGES.load(spark, data_dir), zone)


def logo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension, with a validity interval for each of an asset's logos (SCD Type 2)."""
    return build_logo_dimension(
        spark, QUOTE_MESSAGES.path(data_dir), scratch_folder(spark, "logos")
    )


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by shared logos to identify renamed assets."""
    return assets.group_symbols_by_logo(QUOTE_MESSAGES.load(spark, data_dir))
