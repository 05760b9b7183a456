"""Array functions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, sort_array, struct, transform

from quotemill.functions.binding import let


def array_distinct_by(items: Column, key_func: Callable[[Column], Column]) -> Column:
    """Return the first item for each distinct key, ordered by key. Sorting keeps this fast on very large arrays."""

    def to_sort_entry(item: Column, index: Column) -> Column:
        return struct(
            key_func(item).alias("key"), index.alias("place"), item.alias("item")
        )

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(get(entries, i - 1)["key"]),
        )["item"]

    return let(sort_array(transform(items, to_sort_entry)), deduplicate_sorted)
