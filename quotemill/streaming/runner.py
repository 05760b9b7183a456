"""Start and monitor a job's streaming queries."""

from __future__ import annotations

import logging
import math
import time
from collections import Counter
from collections.abc import Callable
from types import TracebackType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.session import (
    PARQUET_SETTINGS,
    SHUFFLE_PARTITIONS_KEY,
    is_single_node,
    temporary_settings,
)
from quotemill.sources.files import Location, require_locations
from quotemill.sources.scratch import materialize, scratch_scope
from quotemill.sources.tables import BatchId, Table

log = logging.getLogger(__name__)

_WATCH_SECONDS = 1
_REPORT_SECONDS = 60
_STREAMING = "org.apache.spark.sql.execution.streaming"

# On a cluster, state may outgrow the executors' heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disk, the default checkpoint file manager spawns a shell per rename, and files already have checksums.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class QueryConfig(NamedTuple):
    """A query's trigger interval in live mode and the fraction of the shuffle partitions used for its state."""

    every: str = "10 seconds"
    share: float = 1.0


def _stream_settings(
    spark: SparkSession, checkpoint: Location, partition_fraction: float
) -> dict[str, str]:
    """Return a query's shuffle partition setting, plus defaults for any configs not set on the session."""
    defaults = dict(PARQUET_SETTINGS)
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    if is_single_node(spark):
        # Every state partition writes files in every micro-batch, and AQE cannot coalesce state partitions.
        num_partitions = (
            spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
    else:
        defaults |= LARGE_STATE_SETTINGS
    if checkpoint.is_on_local_disk():
        defaults |= _LOCAL_DISK_SETTINGS
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return {
        **missing_settings,
        SHUFFLE_PARTITIONS_KEY: str(
            math.ceil(int(num_partitions) * partition_fraction)
        ),
    }


class StreamJob:
    """A group of streaming queries managed as a unit, each with its own directory under `checkpoint`.

    A `live` job runs until it is stopped. Otherwise, the job processes all available input and terminates.
    Exiting the `with` block awaits termination; if one query fails, all are stopped and the error is raised.
    `counts` accumulates the metrics that the queries report through `DataFrame.observe`.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, live: bool = False):
        require_locations(checkpoint=checkpoint)
        self.spark = spark
        self.checkpoint = checkpoint.rstrip("/")
        self.live = live
        self.queries: dict[str, StreamingQuery] = {}
        self.counts: Counter[str] = Counter()
        self._counted: dict[str, int] = {}

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(
        self,
        exc_type: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            for query in self.queries.values():
                query.stop()

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        config: QueryConfig = QueryConfig(),
        observed: bool = False,
    ) -> None:
        """Start a query. If `observed` is true, its metrics are added to `counts`."""
        trigger = (
            {"processingTime": config.every} if self.live else {"availableNow": True}
        )
        checkpoint = Location(self.spark, self.checkpoint) / name
        with temporary_settings(
            self.spark, _stream_settings(self.spark, checkpoint, config.share)
        ):
            self.queries[name] = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
        if observed:
            self._counted[name] = -1

    def write_table(
        self,
        name: str,
        df: DataFrame,
        table: Table,
        config: QueryConfig = QueryConfig(),
        observed: bool = False,
    ) -> None:
        """Start a query that writes each micro-batch's new and updated rows to `table` exactly once."""
        table.create(df.schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch_idempotently(table, batch_df, self.batch(batch_id))

        self.start(
            name,
            df.writeStream.outputMode("update").foreachBatch(write_batch),
            config,
            observed,
        )

    def process(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, BatchId], None]
    ) -> None:
        """Start a query that passes each micro-batch to `handler`, for logic that stores its state in tables.

        The micro-batch is read from its source once. `handler` receives it in the job's own session, where
        AQE handles skewed joins. Any scratch data the handler writes is deleted afterwards.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(materialize(batch_df, self.spark), self.batch(batch_id))

        self.start(name, df.writeStream.foreachBatch(process_batch))

    def batch(self, batch_id: int) -> BatchId:
        """Return the current micro-batch's `BatchId`. The query ID is stable as long as the checkpoint is kept."""
        return BatchId(
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )

    def catch_up(self) -> None:
        """Wait for the queries started so far to process available input, so downstream queries see their output.

        In live mode this waits for one trigger per query. A downstream query may not trigger again for a week.
        """
        if not self.live:
            self.wait()
        for query in self.queries.values():
            while query.isActive and not (
                query.lastProgress or query.status["message"].startswith("Waiting for")
            ):
                query.awaitTermination(_WATCH_SECONDS)
            if query.exception():
                raise query.exception()

    def wait(self) -> None:
        """Block until all queries terminate, or raise the exception of the first one that fails."""
        next_report = time.monotonic() + _REPORT_SECONDS
        running = list(self.queries.values())
        while running:
            running[0].awaitTermination(_WATCH_SECONDS)
            for query in [query for query in running if not query.isActive]:
                running.remove(query)
                if query.exception():
                    raise query.exception()
            if not running or time.monotonic() >= next_report:
                self._count_observed()
                next_report = time.monotonic() + _REPORT_SECONDS

    def _count_observed(self) -> None:
        for name, last_batch_id in self._counted.items():
            for progress in self.queries[name].recentProgress:
                if progress.batchId > last_batch_id and progress.observedMetrics:
                    self._counted[name] = progress.batchId
                    for metrics in progress.observedMetrics.values():
                        self.counts.update(metrics.asDict())
            if self._counted[name] > last_batch_id:
                log.info("%s so far: %s", name, dict(self.counts))


def write_batch_idempotently(
    table: Table, batch_df: DataFrame, batch_id: BatchId
) -> None:
    """Write a micro-batch unless already committed. A replayed batch is still evaluated to rebuild query state."""
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.add(batch_df, batch_id)
