"""Jobs that inspect the tables and serving stores written by other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.feed import QuoteFeed
from quotemill.sources.store import BarStore, price_table_path
from quotemill.sources.tables import FOLDER_PREFIX, Table


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of a table or the current bars of a serving store."""
    store = BarStore(spark, location)
    return store.read() if store.exists() else Table(spark, location).read()


def unused_folders(spark: SparkSession, location: str) -> list[str]:
    """List the superseded, expired or uncommitted data folders of a table or serving store.

    Jobs never delete data written by earlier runs. These folders are safe to delete while the location is not in use.
    """
    store = BarStore(spark, location)
    candidates = (
        Table(spark, location),
        Table(spark, price_table_path(location)),
        *store.tables.values(),
    )
    tables = [table for table in candidates if table.exists()]
    referenced_names = {
        part
        for table in tables
        for folder in table.version.folders
        for part in folder.split("/")
    }
    return QuoteFeed(spark, location).forgotten_folders() + [
        f"{parent.path}/{name}"
        for parent in (store.loads, *(table.location for table in tables))
        for name in parent.names()
        if name.startswith(f"{FOLDER_PREFIX}-") and name not in referenced_names
    ]
