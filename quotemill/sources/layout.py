"""Partitioning and sorting on write, so that readers can skip most files and Parquet pages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class TableLayout(NamedTuple):
    """The partition and sort columns for a table's files."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def arrange(self, df: DataFrame, across_files: bool) -> DataFrame:
        """Sort within partitions, range-partitioning first if `across_files` is set.

        Range partitioning costs a shuffle but gives each file a narrow range of values.
        """
        sort_cols = [*self.partition_by, *self.sort_by]
        if not sort_cols:
            return df
        return (
            df.repartitionByRange(*sort_cols) if across_files else df
        ).sortWithinPartitions(*sort_cols)
