"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A result written there survives the loss of executors, cuts the lineage of iterative jobs, and has a
known size, from which Spark decides whether it may be broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import is_single_node
from quotemill.sources.files import Location, ManagedLocation

_application_folders: dict[tuple[str, str], ManagedLocation] = {}
_scope: ContextVar[ManagedLocation | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_node(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> ManagedLocation:
    shared_dir = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        app_dir = Location(spark, shared_dir).new_child("quotemill")
        app_dir.remove_at_exit()
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]


def _new_folder(spark: SparkSession, prefix: str) -> ManagedLocation:
    return (_scope.get() or _application_folder(spark)).new_child(prefix)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the application or enclosing `scratch_scope` exits."""
    return _new_folder(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the `with` block's scratch data on exit, so that it does not accumulate in streaming jobs."""
    scope_dir = _application_folder(spark).new_child("scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to scratch storage and read it back, using its own session unless `spark` is given."""
    spark = spark or df.sparkSession
    output_dir = _new_folder(spark, "rows")
    output_dir.write(df)
    return spark.read.schema(df.schema).parquet(output_dir.path)
