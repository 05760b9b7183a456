"""Exact pairwise correlations of daily returns, without materializing a row per symbol pair.

Any two symbols may correlate, and each pair is compared over its own common days, so no index can
prune pairs. The computation is therefore a blocked matrix product. Symbols are hashed into blocks of
bounded size. Each task multiplies two blocks tile by tile and emits only a few rows per symbol.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from quotemill.operators.components import connected_groups
from quotemill.session import ship_module_to_executors
from quotemill.sources.scratch import materialize

ship_module_to_executors(__name__)

# The expected number of symbols in a block. Each series is shuffled once per block, and a task holds two blocks.
BLOCK_SYMBOLS = 16_384
# Each block is split into this many strips to keep the per-tile square matrices small.
_STRIPS = 16
# A variance this small relative to its sum of squares indicates catastrophic cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4


class CorrelationTile(NamedTuple):
    """Correlations between two strips. `rows` and `columns` index into `symbols`, which is sorted by code point.

    `correlation` is -inf for pairs that cannot be compared.
    """

    symbols: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray


def _return_matrix(series: pa.Table) -> np.ndarray:
    """Build a symbol-by-day matrix of returns, with NaN for missing values."""
    day_lists = series["days"].combine_chunks()
    days, col_idx = np.unique(day_lists.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(series)), day_lists.value_lengths().to_numpy())
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[row_idx, col_idx] = series["returns"].combine_chunks().flatten().to_numpy()
    return matrix


def _stable_correlations(returns: np.ndarray, peer_returns: np.ndarray) -> np.ndarray:
    """Correlate one series with several others, centring on each pair's common days for numerical stability."""
    missing = np.isnan(returns + peer_returns)
    x = np.where(missing, np.nan, returns)
    y = np.where(missing, np.nan, peer_returns)
    both_vary = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
        np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
    )
    x = x - np.nanmean(x, axis=1, keepdims=True)
    y = y - np.nanmean(y, axis=1, keepdims=True)
    denominator = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.divide(
        np.nansum(x * y, axis=1),
        denominator,
        out=np.full(len(peer_returns), -np.inf),
        where=both_vary,
    )


def _compute_tile(
    series: pa.Table, rows: np.ndarray, columns: np.ndarray, min_days: int
) -> CorrelationTile:
    returns = _return_matrix(series.take(np.append(rows, columns)))
    present = (~np.isnan(returns)).astype(float)
    centred = np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))
    left = slice(len(rows))
    right = slice(len(rows), None)
    x = centred[left]
    y = centred[right].T
    has_x = present[left]
    has_y = present[right].T

    common_days = has_x @ has_y
    n = np.maximum(common_days, 1)
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    sq_dev_x = sum_sq_x - sum_x**2 / n
    sq_dev_y = sum_sq_y - sum_y**2 / n
    comparable = (
        (common_days >= min_days)
        & (sum_sq_x > 0)
        & (sum_sq_y > 0)
        & (rows[:, None] != columns)
    )
    stable = (
        comparable
        & (sq_dev_x > _CANCELLATION_THRESHOLD * sum_sq_x)
        & (sq_dev_y > _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    correlation = np.full(common_days.shape, -np.inf)
    np.divide(
        x @ y - sum_x * sum_y / n,
        np.sqrt(np.abs(sq_dev_x * sq_dev_y)),
        out=correlation,
        where=stable,
    )

    unstable = comparable & ~stable
    for i in np.flatnonzero(unstable.any(axis=1)):
        correlation[i, unstable[i]] = _stable_correlations(
            returns[i], returns[right][unstable[i]]
        )
    return CorrelationTile(
        series["symbol"].combine_chunks(),
        rows,
        columns,
        common_days.astype(np.int32),
        correlation,
    )


def _iter_tiles(
    series: pa.Table, min_days: int, strip_symbols: int
) -> Iterator[CorrelationTile]:
    """Yield one tile per distinct pair of strips from the `low` and `high` blocks."""
    series = series.sort_by("symbol").combine_chunks()
    low, high = (series[col_name][0].as_py() for col_name in ("low", "high"))

    def split_block(block: int) -> list[np.ndarray]:
        indices = np.flatnonzero(series["block"].to_numpy() == block)
        return [
            indices[start : start + strip_symbols]
            for start in range(0, max(len(indices), 1), strip_symbols)
        ]

    pairs = (
        combinations_with_replacement(split_block(low), 2)
        if low == high
        else product(split_block(low), split_block(high))
    )
    return (_compute_tile(series, rows, columns, min_days) for rows, columns in pairs)


def _collect_return_series(returns: DataFrame) -> DataFrame:
    """Aggregate to one row per symbol, with `days` and `returns` arrays of at most one entry per calendar day."""
    points = collect_list(
        struct(unix_date("day").alias("days"), col("log_return").alias("returns"))
    )
    return materialize(
        returns.groupBy("symbol")
        .agg(points.alias("p"))
        .select("symbol", "p.days", "p.returns")
    )


def _map_tiles(
    series: DataFrame,
    min_days: int,
    block_symbols: int,
    reduce_tiles: Callable[[Iterable[CorrelationTile]], pa.Table],
    schema: str,
) -> DataFrame:
    eligible = series.filter(size("days") >= min_days)
    num_blocks = max(1, math.ceil(eligible.count() / block_symbols))
    return (
        eligible.withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda group: reduce_tiles(
                _iter_tiles(group, min_days, math.ceil(block_symbols / _STRIPS))
            ),
            schema,
        )
    )


def _top_peers_in_tile(tile: CorrelationTile, count: int) -> pa.Table:
    """Return each symbol's top `count` peers in the other strip. `argmax` breaks ties by lowest index."""
    views = [tile]
    if not np.array_equal(tile.rows, tile.columns):
        views.append(
            CorrelationTile(
                tile.symbols,
                tile.columns,
                tile.rows,
                tile.common_days.T,
                tile.correlation.T,
            )
        )
    tables = []
    for symbols, rows, columns, common_days, correlation in views:
        remaining = correlation.copy()
        for _ in range(min(count, len(columns))):
            best_col = remaining.argmax(axis=1)
            row_idx = np.flatnonzero(
                remaining[np.arange(len(rows)), best_col] > -np.inf
            )
            pair_idx = (row_idx, best_col[row_idx])
            remaining[pair_idx] = -np.inf
            key_cols = {
                "symbol": symbols.take(rows[row_idx]),
                "peer": symbols.take(columns[best_col[row_idx]]),
            }
            tables.append(
                pa.table(
                    {
                        **key_cols,
                        "common_days": common_days[pair_idx],
                        "correlation": correlation[pair_idx],
                    }
                )
            )
    return pa.concat_tables(tables)


def _top_peers(tiles: Iterable[CorrelationTile], count: int) -> pa.Table:
    """Return each symbol's top `count` peers across all tiles."""
    candidates = pa.concat_tables(_top_peers_in_tile(tile, count) for tile in tiles)
    candidates = candidates.sort_by(
        [("symbol", "ascending"), ("correlation", "descending"), ("peer", "ascending")]
    )
    symbol_ids = (
        candidates["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return candidates.filter(
        np.arange(len(candidates)) - np.searchsorted(symbol_ids, symbol_ids) < count
    )


def most_correlated_peers(
    returns: DataFrame,
    count: int = 5,
    min_days: int = 20,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's top `count` peers by return correlation, requiring at least `min_days` common days."""
    schema = "symbol string, peer string, common_days int, correlation double"
    candidates = _map_tiles(
        _collect_return_series(returns),
        min_days,
        block_symbols,
        partial(_top_peers, count=count),
        schema,
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    return (
        candidates.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select("symbol", "position", "peer", "common_days", "correlation")
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the edges (`left`, `right`) into `roots`, which maps each node to the minimum node of its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _spanning_forest_edges(
    tiles: Iterable[CorrelationTile], threshold: float
) -> pa.Table:
    """Return a spanning forest of the pairs with correlation >= `threshold`, emitting at most one edge per symbol."""
    roots = None
    for symbols, rows, columns, _, correlation in tiles:
        row_idx, col_idx = np.nonzero(correlation >= threshold)
        roots = _union_components(
            np.arange(len(symbols)) if roots is None else roots,
            rows[row_idx],
            columns[col_idx],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": symbols.take(non_roots), "b": symbols.take(roots[non_roots])})


def correlated_groups(
    returns: DataFrame,
    threshold: float = 0.7,
    min_days: int = 30,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group the symbols that are connected by correlations of at least `threshold`."""
    series = _collect_return_series(returns)
    reduce_tiles = partial(_spanning_forest_edges, threshold=threshold)
    return connected_groups(
        series,
        _map_tiles(series, min_days, block_symbols, reduce_tiles, "a string, b string"),
    )
