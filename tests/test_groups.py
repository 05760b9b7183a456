"""Test correlations against a brute-force pairwise loop, and connected components against breadth-first search."""

import random
from datetime import date, timedelta
from itertools import permutations
from statistics import correlation

import pytest

from quotemill.operators.components import connected_groups
from quotemill.operators.correlation import most_correlated_peers, correlated_groups
from quotemill.plans import market
from tests.brute_force import returns
from tests.support import assert_same_rows, group_by_key, collect_rows


def compute_pairwise_correlations(series, min_common_days):
    correlations = {}
    for a, b in permutations(series, 2):
        common_days = series[a].keys() & series[b].keys()
        x = [series[a][day] for day in common_days]
        y = [series[b][day] for day in common_days]
        if len(common_days) >= min_common_days and len(set(x)) > 1 and len(set(y)) > 1:
            correlations[a, b] = len(common_days), correlation(x, y)
    return correlations


def find_connected_components(symbols, edges):
    neighbours = group_by_key([*edges, *[(b, a) for a, b in edges]])
    rows, unvisited = [], set(symbols)
    while unvisited:
        component = [unvisited.pop()]
        for symbol in component:
            discovered = unvisited.intersection(neighbours.get(symbol, []))
            unvisited -= discovered
            component += discovered
        rows += [(symbol, min(component), len(component)) for symbol in component]
    return rows


def assert_best_peers(result, series):
    correlations = compute_pairwise_correlations(series, 20)
    rows = collect_rows(result)
    assert_same_rows(
        [(a, b, *stats) for a, _, b, *stats in rows],
        [(r[0], r[2], *correlations[r[0], r[2]]) for r in rows],
    )
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    expected = [
        (symbol, rank, value)
        for symbol, values in group_by_key(
            (a, value) for (a, _), (_, value) in correlations.items()
        ).items()
        for rank, value in enumerate(sorted(values, reverse=True)[:5], 1)
    ]
    assert_same_rows([(row[0], row[1], row[4]) for row in rows], expected)


def find_correlated_groups(series):
    return find_connected_components(
        series,
        [
            pair
            for pair, (_, value) in compute_pairwise_correlations(series, 30).items()
            if value >= 0.7
        ],
    )


def create_returns_df(spark, series):
    rows = [
        (symbol, day, value)
        for symbol, daily_returns in series.items()
        for day, value in daily_returns.items()
    ]
    return spark.createDataFrame(rows, "symbol string, day date, log_return double")


def test_correlated_peers(spark, data_dir):
    assert_best_peers(market.correlated_peers(spark, data_dir), returns(data_dir))


def test_co_moving_groups(spark, data_dir):
    assert_same_rows(
        market.co_moving_groups(spark, data_dir),
        find_correlated_groups(returns(data_dir)),
    )


def test_small_block_size_does_not_change_results(spark, data_dir):
    series = returns(data_dir)
    assert_best_peers(
        most_correlated_peers(create_returns_df(spark, series), block_symbols=2), series
    )
    assert_same_rows(
        correlated_groups(create_returns_df(spark, series), block_symbols=2),
        find_correlated_groups(series),
    )


def test_excludes_peers_with_zero_variance_on_common_days(spark):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(60)]
    series = {
        "short": {day: rng.gauss(0, 1) for day in days[:20]},
        "flat early": {
            day: 0.7 if n < 20 else rng.gauss(0, 1) for n, day in enumerate(days)
        },
        "nearly flat early": {
            day: 0.7 + rng.gauss(0, 1e-6) if n < 20 else rng.gauss(0, 1)
            for n, day in enumerate(days)
        },
        "one day short": {day: rng.gauss(0, 1) for day in days[:19]},
    }
    result = most_correlated_peers(create_returns_df(spark, series))
    assert_best_peers(result, series)
    assert [row[2] for row in collect_rows(result) if row[0] == "short"] == [
        "nearly flat early"
    ]


@pytest.mark.parametrize("block_symbols", [3, 100])
def test_tied_peers_are_ordered_by_code_point(spark, block_symbols):
    symbols = ["a", "b", "z", "é", "币", "ａ", "\U0001f4b0"]
    daily_returns = {
        date(2024, 1, 1) + timedelta(days=n): float(n % 2) for n in range(32)
    }
    result = collect_rows(
        most_correlated_peers(
            create_returns_df(spark, dict.fromkeys(symbols, daily_returns)),
            block_symbols=block_symbols,
        )
    )
    assert [row[2] for row in sorted(result) if row[0] == "a"] == symbols[1:6]


def test_connected_groups_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    symbols = [f"s{n}" for n in rng.sample(range(10_000), 700)]
    chain_nodes = symbols[:300]
    star_nodes = symbols[300:500]
    random_nodes = symbols[500:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(star_nodes[0], symbol) for symbol in star_nodes],
    ]
    edges += [tuple(rng.sample(random_nodes, 2)) for _ in range(100)]
    result = connected_groups(
        spark.createDataFrame([(symbol,) for symbol in symbols * 2], "symbol string"),
        spark.createDataFrame(edges * 2, "a string, b string"),
    )
    assert_same_rows(result, find_connected_components(symbols, edges))
