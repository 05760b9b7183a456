"""Spark session settings.

Results never depend on these settings: the library returns the same rows in any session time zone, with or
without ANSI mode.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Config key and default for the number of price rows each task aggregates into bars.
ROWS_PER_TASK_KEY = "spark.quotemill.taskRows"
_DEFAULT_ROWS_PER_TASK = "200000"
# The default timestamp encoding has no statistics, which prevents time filters from skipping row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
RECOMMENDED_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages and messages are expensive to parse, so give each row group its own task when cores are idle.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming and iterative jobs rerun the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quotemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`.

    Master and resource configuration are left to `spark-submit`.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_single_node(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share one machine and its disk."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def target_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for `rows` rows based on the `ROWS_PER_TASK_KEY` setting, at least one per core."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, _DEFAULT_ROWS_PER_TASK))
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the scan and shuffle partition counts if they are too low for `rows` rows."""
    num_tasks = target_task_count(spark, rows)
    keys = (_MIN_SCAN_PARTITIONS_KEY, SHUFFLE_PARTITIONS_KEY)
    with temporary_settings(
        spark,
        {
            key: str(num_tasks)
            for key in keys
            if int(spark.conf.get(key) or 0) < num_tasks
        },
    ):
        yield


def ship_module_to_executors(module_name: str) -> None:
    """Pickle a module's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
