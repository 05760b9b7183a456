"""Jobs that build tables from a full read of the topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quotemill.operators.assets import build_logo_versions
from quotemill.operators.messages import QUOTE_FIELDS, validate_messages
from quotemill.sources.scratch import materialize, scratch_scope
from quotemill.sources.tables import Table
from quotemill.sources.topics import open_topic

log = logging.getLogger(__name__)


def screen_topic(
    spark: SparkSession, topic: str, accepted: str, quarantine: str
) -> dict[str, int]:
    """Write valid quotes to `accepted`, and rejected messages with their raw payloads to `quarantine`.

    Returns the number of rejected messages per reason. Each message is decoded once.
    """
    is_rejected = col("reason").isNotNull()
    validated = validate_messages(open_topic(topic).read(spark))
    with scratch_scope(spark):
        validated = materialize(
            validated.withColumn("payload", when(is_rejected, col("payload")))
        )
        Table(spark, accepted).replace(
            validated.filter(~is_rejected).select(
                "message_id", "received_at", *QUOTE_FIELDS
            )
        )
        rejected = validated.filter(is_rejected).select(
            "message_id", "received_at", "payload", "reason"
        )
        rejected = Table(spark, quarantine).replace(rejected)
    counts = dict(sorted(rejected.groupBy("reason").count().collect()))
    log.info("Rejected messages per reason: %s", counts)
    return counts


def build_logo_dimension(spark: SparkSession, topic: str, dimension: str) -> DataFrame:
    """Write each asset's logo history as a slowly changing dimension (SCD Type 2)."""
    return Table(spark, dimension, ["symbol", "version"]).replace(
        build_logo_versions(open_topic(topic).read(spark))
    )
