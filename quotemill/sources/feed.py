"""Staging feed that passes a consumer's decoded quotes to the streaming queries that persist them.

The feed is a Spark file sink in the serving store, partitioned by write date. Files expire from its metadata log
after `RETENTION`, which keeps file listings bounded for those queries. It has no other readers; prices are stored
long term in a separate table.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.time import utc_day
from quotemill.sources.datasets import PRICE_TICKS
from quotemill.sources.files import Location

# The weekly bar query reads the feed once a week, which leaves three weeks to restart a stopped live consumer.
RETENTION = timedelta(days=28)
_DATE_COLUMN = "written_on"


class QuoteFeed:
    """Staging feed of ticks for the serving store at `store`."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self.location = Location(spark, store) / "feed"

    def writer(self, ticks_df: DataFrame) -> DataStreamWriter:
        """Return a writer that adds one file per shuffle partition and micro-batch, regardless of input parallelism."""
        repartitioned_df = ticks_df.repartition("tick_id").withColumn(
            _DATE_COLUMN, utc_day(current_timestamp())
        )
        options = {"path": self.location.path, "retention": f"{RETENTION.days}d"}
        return (
            repartitioned_df.writeStream.partitionBy(_DATE_COLUMN)
            .format("parquet")
            .options(**options)
        )

    def follow(self) -> DataFrame:
        """Read the ticks as a stream."""
        reader = self._spark.readStream.schema(
            f"{PRICE_TICKS.schema}, {_DATE_COLUMN} date"
        )
        return reader.parquet(self.location.path).drop(_DATE_COLUMN)

    def forgotten_folders(self) -> list[str]:
        """Return the paths of date partitions entirely older than the retention period plus a one-day margin."""
        cutoff = f"{_DATE_COLUMN}={(datetime.now(timezone.utc) - RETENTION - timedelta(days=1)).date()}"
        expired = [
            name
            for name in self.location.names()
            if name.startswith(f"{_DATE_COLUMN}=") and name < cutoff
        ]
        return [f"{self.location.path}/{name}" for name in expired]
