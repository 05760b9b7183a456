"""Skew-tolerant running aggregates and as-of joins that avoid sorting a hot key in a single task.

Rows are shuffled once, for a window partitioned by key and slice. For the few keys that are split, a second
scan computes a partial aggregate per slice, and each row merges in those of the preceding or following slices.
Inputs are therefore scanned up to three times, and should be materialised if they are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from quotemill.operators.joins import skew_join
from quotemill.operators.slicing import with_slices


class FrameBounds(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    THROUGH = "earlier rows and the current one"
    BEFORE = "earlier rows"
    AFTER = "later rows"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` that ignores nulls, with a `combine` function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    span: FrameBounds


def total(value: Column, span: FrameBounds = FrameBounds.THROUGH) -> RunningAggregate:
    """Define a running sum, which is null for an empty frame."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b), span)


def greatest(
    value: Column, span: FrameBounds = FrameBounds.THROUGH
) -> RunningAggregate:
    """Define a running maximum. For a struct whose first field is a timestamp, this selects the latest row."""
    return RunningAggregate(value, F.max, F.greatest, span)


def least(value: Column, span: FrameBounds = FrameBounds.THROUGH) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, F.least, span)


def time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max of `time_col` as literals for Parquet predicate pushdown, or nulls if `df` is empty."""
    bounds = df.agg(unix_micros(F.min(time_col)), unix_micros(F.max(time_col))).first()
    min_ts, max_ts = (timestamp_micros(lit(micros).cast("long")) for micros in bounds)
    return min_ts, max_ts


def _window_spec(
    partition_cols: Sequence[str], order_cols: Sequence[str], span: FrameBounds
) -> WindowSpec:
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort order instead.
    direction = desc if span is FrameBounds.AFTER else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(
        Window.unboundedPreceding, 0 if span is FrameBounds.THROUGH else -1
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate in `aggs`, partitioned by `keys` and ordered by `order_cols`.

    `order_cols` should end in a unique tiebreaker: tied rows have no defined order and cannot be split across slices.
    """
    sliced = with_slices(df, keys, order_cols)
    slice_keys = [*keys, "slice"]
    local_exprs = {}
    partial_exprs = []
    carry_exprs = []
    final_exprs = {}
    for name, agg in aggs.items():
        carry_window = _window_spec(
            keys,
            ["slice"],
            FrameBounds.AFTER if agg.span is FrameBounds.AFTER else FrameBounds.BEFORE,
        )
        local_exprs[f"_inner_{name}"] = agg.aggregate(agg.value).over(
            _window_spec(slice_keys, order_cols, agg.span)
        )
        partial_exprs.append(agg.aggregate(agg.value).alias(name))
        carry_exprs.append(
            agg.aggregate(col(name)).over(carry_window).alias(f"_carry_{name}")
        )
        final_exprs[name] = agg.combine(col(f"_inner_{name}"), col(f"_carry_{name}"))

    # Safe to broadcast: there are at most two rows per split point.
    carry_df = broadcast(
        sliced.filter("is_cut")
        .groupBy(*slice_keys)
        .agg(*partial_exprs)
        .select(*slice_keys, *carry_exprs)
    )
    passthrough_cols = [name for name in df.columns if name not in aggs]
    return (
        skew_join(sliced.withColumns(local_exprs), carry_df, slice_keys, "left")
        .withColumns(final_exprs)
        .select(*passthrough_cols, *aggs)
    )


def as_of_aggregate(
    probes: DataFrame,
    probe_position: Column,
    facts: DataFrame,
    fact_position: Column,
    keys: Sequence[str] = (),
    **aggs: RunningAggregate,
) -> DataFrame:
    """For each probe row, compute `aggs` over the facts with matching keys at or before its position.

    With `greatest` of a struct this is an as-of join; with `total` it is a cumulative sum. `FrameBounds.AFTER`
    aggregates the later facts instead. Both inputs are unioned and sorted together, which avoids a range
    join. Their rows should be distinct, so that many rows at the same position can be split across slices.
    """

    def build_sort_columns(
        df: DataFrame, position: Column, is_probe: bool
    ) -> list[Column]:
        return [
            position.alias("_at"),
            lit(is_probe).alias("_is_probe"),
            xxhash64(*df.columns).alias("_tie"),
        ]

    fact_values = facts.select(
        *keys,
        *build_sort_columns(facts, fact_position, False),
        *[agg.value.alias(name) for name, agg in aggs.items()],
    )
    unioned = fact_values.unionByName(
        probes.select("*", *build_sort_columns(probes, probe_position, True)),
        allowMissingColumns=True,
    )
    union_aggs = {name: replace(agg, value=col(name)) for name, agg in aggs.items()}
    aggregated = with_running_aggregates(
        unioned, keys, ["_at", "_is_probe", "_tie"], **union_aggs
    )
    return aggregated.filter("_is_probe").select(*probes.columns, *aggs)
