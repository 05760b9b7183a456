"""Joins that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. Null-safe keys are hashed differently from
    grouping keys, so this holds even next to an aggregation on the same keys. Spark still broadcasts a
    lookup table whose runtime size is below the broadcast threshold.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
