"""Readers for fetched listing pages. Both supported formats are read with the `quote_pages` schema.

html:PATH   a directory with one HTML file per page, as saved by any download tool
PATH        a Parquet archive of pages
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64
from pyspark.sql.streaming import DataStreamReader

from quotemill.sources.datasets import QUOTE_PAGES

FOLDER_PREFIX = "html:"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _load_saved_pages(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Load HTML files, using the modification time as `fetched_at` and a hash of the path as `page_id`."""
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(location.removeprefix(FOLDER_PREFIX))
    )
    return files_df.select(
        xxhash64("path").alias("page_id"),
        col("path").alias("url"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
        col("modificationTime").alias("fetched_at"),
    )


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read all pages at `location`."""
    if location.startswith(FOLDER_PREFIX):
        return _load_saved_pages(spark.read, location)
    return QUOTE_PAGES.read(spark, location)


def stream_pages(spark: SparkSession, location: str) -> DataFrame:
    """Stream existing and newly added pages from `location`."""
    if location.startswith(FOLDER_PREFIX):
        return _load_saved_pages(spark.readStream, location)
    return QUOTE_PAGES.stream(spark, location)
