"""Suffix sorting on Spark using the DC3 difference cover algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

The input has one row per integer `symbol`, with its `sequence` id and a `position` that is globally unique and
consecutive within a sequence. Suffixes do not cross sequence boundaries.

1. Sample two of every three positions, sort their symbol triples and assign each an order-preserving id.
2. If the ids are not unique, recursively sort the sequences of ids to rank the sample suffixes.
3. Merge in the remaining suffixes. Any two suffixes both reach sample positions at a common offset of at most
   two, so they can be compared using a few symbols and one rank.

Every step is a distributed sort, join or aggregation. Equal keys are spread across tasks by position to avoid skew.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from quotemill.llm.corpus import checkpoint_and_clean_up, save_checkpoint
from quotemill.operators.joins import skew_join
from quotemill.operators.ordering import (
    FrameBounds,
    greatest,
    with_running_aggregates,
    total,
)

# Pads positions past the end of a sequence. Sorts before all symbols, triple ids and ranks.
END_SENTINEL = -(2**63)
_TRIPLE_COLUMNS = ["first", "second", "third"]


def _lookahead(col_name: str, offset: int, stride: int) -> Column:
    """Return a column's value `offset` symbols ahead. In recursive calls, adjacent symbols are `stride` positions apart."""
    sequence_window = Window.partitionBy("sequence", col("position") % stride).orderBy(
        "position"
    )
    return (
        lead(col_name, offset, END_SENTINEL).over(sequence_window)
        if offset
        else col(col_name)
    )


def _phase(stride: int) -> Column:
    return expr(f"position div {stride} % 3")


def _rank_sample_suffixes(symbols: DataFrame, depth: float, stride: int) -> DataFrame:
    """Return `position` and `rank` for the sample suffixes (phases 1 and 2). Ranks are ordered but may have gaps."""
    triple_exprs = [
        _lookahead("symbol", offset, stride).alias(name)
        for offset, name in enumerate(_TRIPLE_COLUMNS)
    ]
    triples = save_checkpoint(
        symbols.select("sequence", "position", *triple_exprs).filter(
            _phase(stride) != 0
        )
    )
    sorted_triples = (
        triples.select(*_TRIPLE_COLUMNS).distinct().orderBy(*_TRIPLE_COLUMNS)
    )
    triple_ids = save_checkpoint(
        sorted_triples.withColumn("symbol", monotonically_increasing_id())
    )
    reduced_symbols = skew_join(triples, triple_ids, _TRIPLE_COLUMNS).drop(
        *_TRIPLE_COLUMNS
    )
    if depth <= 3 * stride or triple_ids.count() == triples.count():
        return reduced_symbols.select("position", col("symbol").alias("rank"))
    return _rank_recursively(save_checkpoint(reduced_symbols), depth, 3 * stride)


def _merge_ranks(symbols: DataFrame, sample_ranks: DataFrame, stride: int) -> DataFrame:
    """Rank every suffix by counting the smaller suffixes in each phase.

    No single sort key orders all three phases, but one exists for each pair. This builds three sorted groups, each
    pairing a primary phase (the `host` column) with the next phase. A suffix's rank is the number of suffixes before
    it in the group where its phase is primary, plus the number of primary-phase suffixes before it in its other group.
    """
    with_lookahead = symbols.join(sample_ranks, "position", "left").select(
        "position",
        "symbol",
        "rank",
        _lookahead("symbol", 1, stride).alias("next_symbol"),
        _lookahead("rank", 1, stride).alias("next_rank"),
        _lookahead("rank", 2, stride).alias("second_next_rank"),
    )
    padding = lit(0)
    keys_by_group = [
        ("symbol", "next_rank", padding),
        ("rank", padding, padding),
        ("symbol", "next_symbol", "second_next_rank"),
    ]
    exploded = with_lookahead.withColumn(
        "host", explode(array(_phase(stride), (_phase(stride) + 2) % 3))
    )
    sort_key = [
        array(*choices)[col("host")].alias(name)
        for name, choices in zip(_TRIPLE_COLUMNS, zip(*keys_by_group))
    ]
    is_primary_phase = col("host") == _phase(stride)
    running_counts = with_running_aggregates(
        save_checkpoint(exploded.select("position", "host", *sort_key)),
        ["host"],
        [*_TRIPLE_COLUMNS, "position"],
        suffixes=total(lit(1)),
        hosts=total(is_primary_phase.cast("int")),
    )
    num_smaller = when(is_primary_phase, col("suffixes") - 1).otherwise(col("hosts"))
    return running_counts.groupBy("position").agg(F.sum(num_smaller).alias("rank"))


def _rank_recursively(symbols: DataFrame, depth: float, stride: int) -> DataFrame:
    return _merge_ranks(
        symbols,
        checkpoint_and_clean_up(
            symbols.sparkSession, partial(_rank_sample_suffixes, symbols, depth, stride)
        ),
        stride,
    )


def rank_suffixes(symbols: DataFrame, depth: float = math.inf) -> DataFrame:
    """Return the `position` and zero-based `rank` of every suffix.

    A finite `depth` stops the recursion early. Suffixes that share their first `depth` symbols are then treated like
    identical suffixes: they are adjacent in unspecified order and may share a rank.
    """
    typed_symbols = symbols.select("sequence", "position", col("symbol").cast("long"))
    return checkpoint_and_clean_up(
        symbols.sparkSession, partial(_rank_recursively, typed_symbols, depth, 1)
    )


def find_longest_repeats(symbols: DataFrame, depth: int) -> DataFrame:
    """Return each `position` whose symbol recurs and the length (`repeated`) of the longest repeat starting there.

    Lengths are in symbols and capped at `depth`. Only adjacent suffixes are compared, because a suffix shares its
    longest common prefix (LCP) with one of its two neighbours in the suffix array.
    """
    prefixes = symbols.select(
        "position",
        array(*(_lookahead("symbol", i, 1) for i in range(depth))).alias("prefix"),
    )
    ranked = save_checkpoint(prefixes.join(rank_suffixes(symbols, depth), "position"))
    previous = greatest(struct("rank", "position", "prefix"), FrameBounds.BEFORE)
    adjacent_pairs = with_running_aggregates(
        ranked, [], ["rank", "position"], previous=previous
    )
    prefix = col("prefix")
    prev_prefix = col("previous.prefix")
    lcp_length = coalesce(
        *(
            when((prefix[i] != prev_prefix[i]) | (prefix[i] == END_SENTINEL), i)
            for i in range(depth)
        ),
        lit(depth),
    )
    return (
        adjacent_pairs.filter(prefix[0] == prev_prefix[0])
        .select(
            explode(array("position", "previous.position")).alias("position"),
            lcp_length.alias("common"),
        )
        .groupBy("position")
        .agg(F.max("common").alias("repeated"))
    )
