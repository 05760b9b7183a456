"""The three quote topic backends. Each returns the columns `message_id`, `received_at` and `payload`.

    kafka://host:port,host:port/name   a Kafka topic; requires Spark's Kafka connector on the classpath
    jsonl:PATH                         a directory of text files with one message per line
    PATH                               a Parquet archive of a topic; read-only

Spark source options may be appended as a query string, e.g. `?maxOffsetsPerTrigger=1000000`, `?maxFilesPerTrigger=100`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from quotemill.session import ship_module_to_executors
from quotemill.sources.datasets import QUOTE_MESSAGES, file_stream_path

ship_module_to_executors(__name__)

FOLDER_PREFIX = "jsonl:"
_PARTITION_BITS = 16


@dataclass(frozen=True)
class ArchivedTopic:
    """A Parquet archive of a topic, with the original message IDs and arrival times."""

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return QUOTE_MESSAGES.read(spark, self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing and newly added files."""
        return QUOTE_MESSAGES.stream(spark, self.path, **self.options)


def _assign_message_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign sequential IDs within each run of equal `message_id`. Spark cannot number rows in a streaming query."""
    last_base_id, next_id = None, 0
    for batch in filter(len, batches):
        base_ids = batch["message_id"].to_numpy()
        row_index = np.arange(len(batch))
        ids = (
            base_ids
            + row_index
            - np.maximum.accumulate(
                np.where(np.diff(base_ids, prepend=base_ids[0]) != 0, row_index, 0)
            )
        )
        if base_ids[0] == last_base_id:
            ids[base_ids == last_base_id] += next_id - last_base_id
        last_base_id, next_id = base_ids[-1], ids[-1] + 1
        yield batch.set_column(0, "message_id", pa.array(ids))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by text files, one message per line. Arrival time is the file's modification time.

    IDs start at a hash of the file name and increase with each line. They have gaps at input split boundaries,
    so two reads produce the same IDs only if Spark splits the file the same way.

    In a streaming file sink's directory, Spark reads only the files committed by that sink, so the directory
    cannot be shared with another writer.
    """

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return self._as_messages(spark.read.text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing and newly added files."""
        return self._as_messages(
            spark.readStream.options(**self.options).text(
                file_stream_path(spark, self.path)
            )
        )

    def publish(self, df: DataFrame) -> None:
        """Append the `value` of every row as one message."""
        df.write.mode("append").text(self.path)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the `value` of every row exactly once."""
        return df.writeStream.format("text").option("path", self.path)

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        # A split never has twice as many lines as bytes, so the ID ranges of a file's splits cannot overlap.
        base_id = shiftrightunsigned(xxhash64("_metadata.file_name"), 2) + 2 * col(
            "_metadata.file_block_start"
        )
        messages = lines.select(
            base_id.alias("message_id"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").cast("binary").alias("payload"),
        )
        return messages.mapInArrow(_assign_message_ids, QUOTE_MESSAGES.schema)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset unless `startingOffsets` is set."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return self.as_messages(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream retained and newly published messages."""
        return self.as_messages(
            spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def publish(self, df: DataFrame) -> None:
        """Send the `value` of every row as one message."""
        df.write.format("kafka").options(**self.write_options).save()

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that sends the `value` of every row at least once."""
        return df.writeStream.format("kafka").options(**self.write_options)

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka source options."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        """Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. IDs are unique in the topic and increase within each partition."""
        return records.select(
            (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias(
                "message_id"
            ),
            col("timestamp").alias("received_at"),
            col("value").alias("payload"),
        )


def open_topic(location: str) -> ArchivedTopic | FolderTopic | KafkaTopic:
    """Parse `location` and return the matching topic backend."""
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query, strict_parsing=True))
    if address.startswith("kafka://"):
        parts = urlsplit(address)
        return KafkaTopic(parts.netloc, parts.path.strip("/"), options)
    if address.startswith(FOLDER_PREFIX):
        return FolderTopic(address.removeprefix(FOLDER_PREFIX), options)
    return ArchivedTopic(address, options)


def writable_topic(location: str) -> FolderTopic | KafkaTopic:
    """Open the topic at `location` for publishing. Raises ValueError for a read-only archive."""
    topic = open_topic(location)
    if isinstance(topic, ArchivedTopic):
        raise ValueError(
            f"Cannot publish to an archive; use {FOLDER_PREFIX}{location} or a kafka:// address"
        )
    return topic
