"""Range partitioning of hot keys into ordered slices that can be processed in parallel.

A window partitioned by symbol sends every tick of a hot asset to a single task. Sampling identifies the
skewed keys and their split points, so a burst of ticks or many duplicates at one timestamp get as many
slices as needed. The sample only affects how balanced the slices are, never the query result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    min_by,
    pmod,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quotemill.functions.binding import with_pushdown_barrier
from quotemill.session import SHUFFLE_PARTITIONS_KEY

# Session config key and default for the minimum rows per slice, below which splitting is not worthwhile.
MIN_SLICE_ROWS_KEY = "spark.quotemill.leastSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "2000"
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


def _sorted_sample(sort_keys: DataFrame) -> list[Row]:
    """Collect a sorted random sample, with a size limit proportional to the number of shuffle partitions."""
    conf = sort_keys.sparkSession.conf
    fraction = min(
        1.0,
        _SAMPLES_PER_SLICE / int(conf.get(MIN_SLICE_ROWS_KEY, _DEFAULT_MIN_SLICE_ROWS)),
    )
    num_buckets = (
        _SAMPLES_PER_SLICE
        * _SLICES_PER_PARTITION
        * int(conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    row_hash = xxhash64(*sort_keys.columns)
    sampled = sort_keys.sample(fraction, seed=0).dropna()
    bucket_samples = sampled.groupBy(pmod(row_hash, lit(num_buckets))).agg(
        min_by(struct("*"), row_hash)
    )
    return sorted(sort_key for _, sort_key in bucket_samples.collect())


def with_slices(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add an `is_cut` flag for split keys and a `slice` index that is non-decreasing in each key's sort order.

    Scans `df` once. Chooses at most a few split points per shuffle partition, and none for low-volume keys.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(lit(0), *keys)
    sort_exprs = [
        key_hash.alias("_key"),
        *[
            (unix_micros(n) if dtypes[n] == "timestamp" else col(n)).alias(n)
            for n in order_cols
        ],
    ]
    sort_keys = df.select(*sort_exprs)
    candidates = _sorted_sample(sort_keys)[::_SAMPLES_PER_SLICE]
    splits = [
        current.asDict()
        for previous, current in pairwise(candidates)
        if previous["_key"] == current["_key"]
    ]
    flagged = df.withColumn(
        "is_cut", key_hash.isin(sorted({split["_key"] for split in splits}))
    )
    if not splits:
        return flagged.withColumn("slice", lit(0))

    sort_key_type = sort_keys.schema.toNullable()
    # Use a scalar subquery: a literal array would be inlined in the plan at every step of the binary search.
    splits_df = df.sparkSession.createDataFrame(
        pa.table({"cuts": [json.dumps(splits)]})
    )
    splits_array = splits_df.select(
        from_json("cuts", ArrayType(sort_key_type))
    ).scalar()
    return _assign_slice_index(
        flagged,
        when(col("is_cut"), struct(*sort_exprs).cast(sort_key_type)),
        splits_array,
        len(splits),
    )


def _assign_slice_index(
    df: DataFrame, sort_key: Column, splits: Column, count: int
) -> DataFrame:
    """Add `slice`, the number of `splits` at or before `sort_key`, by binary search with one projection per step."""
    slice_index = col("_passed")
    search_df = df.withColumns({"_place": sort_key, "_passed": lit(0)})
    for step in (2**bit for bit in reversed(range(count.bit_length()))):
        should_advance = try_element_at(splits, slice_index + step) <= col("_place")
        search_df = search_df.withColumn(
            "_passed", slice_index + when(should_advance, step).otherwise(0)
        )
    # Without the barrier, the optimizer inlines each step to resolve a join key, doubling the expression every time.
    return search_df.select(
        *df.columns, with_pushdown_barrier(slice_index.alias("slice"))
    )
