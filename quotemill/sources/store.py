"""The serving store: one bar table per fixed timeframe, plus the raw price table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.functions.time import window_seconds
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.prices import PRICE_KEY, PRICE_PARTITION
from quotemill.sources.files import Location
from quotemill.sources.layout import TableLayout
from quotemill.sources.tables import FOLDER_PREFIX, BatchId, Table, read_layers
from quotemill.timeframes import FIXED_TIMEFRAMES, PRICE_TABLE, FixedTimeframe

_BAR_LAYOUT = TableLayout(sort_by=("window_start", "symbol"))


def price_table_path(store_path: str) -> str:
    """Return the path of a serving store's raw price table."""
    return f"{store_path.rstrip('/')}/{PRICE_TABLE}"


def price_table(spark: SparkSession, path: str) -> Table:
    """Return a raw price table with the layout shared by the consumer and the maintenance jobs."""
    return Table(
        spark,
        path,
        layout=TableLayout((PRICE_PARTITION,), (PRICE_KEY, "ts", "tick_id")),
    )


class BarStore:
    """The bar tables of a serving store, each with one current bar per symbol and window.

    A streaming query writes to one of `tables`. A batch job writes all timeframes in one pass with `replace`
    or `upsert`. Reading a timeframe scans only that timeframe's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeframes: Sequence[FixedTimeframe] = FIXED_TIMEFRAMES,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.loads = self.location / "loads"
        self.tables = {
            t.name: Table(spark, (self.location / t.table).path, BAR_KEY, _BAR_LAYOUT)
            for t in timeframes
        }

    def exists(self) -> bool:
        """Return whether any of the tables exists."""
        return any(table.exists() for table in self.tables.values())

    def last_batch(self, writer: str) -> int | None:
        """Return the latest batch number that `writer` committed to all tables, or None if there is none."""
        batch_numbers = [
            table.version.applied.get(writer) for table in self.tables.values()
        ]
        return None if None in batch_numbers else min(batch_numbers)

    def create(self, schema: StructType) -> None:
        """Create an empty table for each timeframe that does not have one yet."""
        for table in self.tables.values():
            table.create(schema)

    def read(self) -> DataFrame:
        """Read a snapshot of the current bars, unaffected by later commits."""
        tables = [table for table in self.tables.values() if table.exists()]
        if not tables:
            raise FileNotFoundError(f"No bars at {self.location.path}")
        layers = [
            [path for path in paths if path]
            for paths in zip_longest(*[table.paths for table in tables])
        ]
        return read_layers(self.spark, layers, tables[0].schema, BAR_KEY)

    def replace(self, bars_df: DataFrame) -> DataFrame:
        """Overwrite all tables with `bars_df` and return the stored bars."""
        _, folders = self._write(bars_df)
        for timeframe, table in self.tables.items():
            table.publish(
                {folders[timeframe]: 0} if timeframe in folders else {}, bars_df.schema
            )
        return self.read()

    def upsert(self, bars_df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Upsert `bars_df` by key and return the written bars.

        Retrying a partially committed `batch_id` updates only the tables that have not yet committed it.
        """
        written_df, folders = self._write(bars_df)
        for timeframe, table in self.tables.items():
            if batch_id and table.has(batch_id):
                continue
            if timeframe in folders:
                table.add_folder(folders[timeframe], bars_df.schema, batch_id)
            else:
                table.publish(table.version.folders, bars_df.schema, batch_id)
        return written_df

    def _write(self, bars_df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Write one partition per timeframe. Return the written bars and each partition's table-relative path.

        Each file covers a narrow time range, so history queries can skip most files. The partition column is
        the window length, because Spark sorts numbers much faster than strings.
        """
        target = self.loads.new_child(FOLDER_PREFIX)
        layout = _BAR_LAYOUT._replace(partition_by=("seconds",))
        target.write(
            layout.arrange(
                bars_df.withColumn("seconds", window_seconds()), across_files=True
            ),
            "seconds",
        )
        written_names = target.names()
        partitions = {
            t.name: name
            for t in FIXED_TIMEFRAMES
            if (name := f"seconds={t.seconds}") in written_names
        }
        written_df = (
            self.spark.read.schema(bars_df.schema).parquet(target.path).drop("seconds")
        )
        return written_df, {
            timeframe: f"../loads/{target.name}/{name}"
            for timeframe, name in partitions.items()
        }
