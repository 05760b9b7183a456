"""Input datasets and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.prices import PRICE_KEY, PRICE_PARTITION
from quotemill.sources.files import Location
from quotemill.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    """A Parquet input with an explicit schema, so that jobs never rely on schema inference.

    `prune_by` lists extra pruning columns in the library's own tables, which are read when present.
    """

    name: str
    columns: dict[str, str]
    prune_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file, a Parquet directory, or a table written by another job."""
        table = Table(spark, path)
        df = (
            table.read()
            if table.exists()
            else spark.read.schema(self.schema).parquet(path)
        )
        return df.select(
            *self.columns, *(name for name in self.prune_by if name in df.columns)
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from its path under `data_dir`."""
        return self.read(spark, self.path(data_dir))

    def stream(self, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
        return (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(file_stream_path(spark, path))
        )


def file_stream_path(spark: SparkSession, path: str) -> str:
    """Adapt `path` for the file stream source, which only accepts a single file as a glob pattern."""
    if not Location(spark, path).is_file():
        return path
    parent, separator, filename = path.rpartition("/")
    return f"{parent}{separator}{{{filename}}}"


PRICE_TICKS = Dataset(
    "price_ticks",
    {"tick_id": "bigint", "symbol": "string", "ts": "timestamp", "price": "double"},
)
QUOTE_MESSAGES = Dataset(
    "quote_messages",
    {"message_id": "bigint", "received_at": "timestamp", "payload": "binary"},
)
QUOTE_PAGES = Dataset(
    "quote_pages",
    {"page_id": "bigint", "url": "string", "html": "string", "fetched_at": "timestamp"},
)
WATCHLIST = Dataset("watchlist", {"asset_name": "string"})
BAR_LOG = Dataset(
    "bar_log",
    {
        "entry_id": "bigint",
        "timeframe": "string",
        "symbol": "string",
        "time_window": "struct<start_ts: timestamp, end_ts: timestamp>",
        "avg_price": "double",
        "batch_id": "bigint",
    },
)
HISTORY_REQUESTS = Dataset(
    "history_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "symbol": "string",
        "timeframe": "string",
    },
)
DATASETS = (
    PRICE_TICKS,
    QUOTE_MESSAGES,
    QUOTE_PAGES,
    WATCHLIST,
    BAR_LOG,
    HISTORY_REQUESTS,
)

# Projection of the price ticks without IDs, used to compute bars and histories.
PRICES = Dataset(
    PRICE_TICKS.name,
    {"symbol": "string", "ts": "timestamp", "price": "double"},
    prune_by=(PRICE_PARTITION, PRICE_KEY),
)
