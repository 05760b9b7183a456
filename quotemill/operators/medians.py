"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, percentile_approx, when

from quotemill.operators.joins import skew_join
from quotemill.sources.scratch import materialize


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact `median` of a finite-valued column per group, averaging the middle two for even counts.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. Here a first pass
    uses a quantile sketch, whose rank error is at most 1 / `accuracy`, to bound the median. A second
    pass only counts the values outside those bounds, leaving a few in ten thousand to sort.
    """
    margin = 3 / accuracy
    value = col(value_col)
    quantiles = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = materialize(
        df.groupBy(*keys).agg(quantiles[0].alias("low"), quantiles[1].alias("high"))
    )
    bucket = (
        when(value < col("low"), -math.inf)
        .when(value > col("high"), math.inf)
        .otherwise(value)
    )
    unresolved_bounds = bounds.filter(col("low") < col("high"))
    histogram = (
        skew_join(df.select(*keys, value_col), unresolved_bounds, keys)
        .groupBy(*keys, bucket.alias("level"))
        .count()
    )

    group_window = Window.partitionBy(*keys).orderBy("level")
    cumulative_counts = histogram.withColumns(
        {
            "through": F.sum("count").over(
                group_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "size": F.sum("count").over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    is_median_bucket = (2 * (col("through") - col("count")) <= col("size")) & (
        2 * col("through") >= col("size")
    )
    medians = (
        cumulative_counts.filter(is_median_bucket)
        .groupBy(*keys)
        .agg(avg("level").alias("median"))
    )
    return medians.union(bounds.filter(col("low") == col("high")).select(*keys, "low"))
