"""Compare iterative queries with pure Python reference implementations."""

import math
from statistics import fmean, pstdev

import pytest

from quotemill.operators.clipping import sigma_clipped_weekly_means
from quotemill.operators.closes import daily_closes, daily_returns
from quotemill.plans import charts, quality
from quotemill.sources.datasets import PRICE_TICKS
from quotemill.timeframes import DAY, HOUR, WEEK
from tests.brute_force import closes, good_ticks
from tests.support import (
    assert_same_rows,
    timestamp_at,
    floor_timestamp,
    create_df,
    group_by_key,
    collect_rows,
)


def exponential_average(values, periods):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (periods + 1) * (value - averages[-1]))
    return averages


def test_exponential_trend_signals(spark, data_dir):
    expected = []
    for symbol, series in closes(data_dir, HOUR).items():
        fast_ema, slow_ema = (
            exponential_average(list(series.values()), periods) for periods in (12, 26)
        )
        ratios = [fast / slow for fast, slow in zip(fast_ema, slow_ema)]
        expected += [
            (symbol, *row)
            for row in zip(
                series, fast_ema, slow_ema, ratios, exponential_average(ratios, 9)
            )
        ]
    assert_same_rows(charts.exponential_trend_signals(spark, data_dir), expected)


def test_relative_strength_index(spark, data_dir):
    expected = []
    for symbol, series in closes(data_dir, DAY).items():
        days, prices = list(series), list(series.values())
        avg_gain = avg_loss = 0.0
        for n in range(1, len(prices)):
            change = prices[n] - prices[n - 1]
            prev_weight = 14 if n <= 14 else 13
            avg_gain = (prev_weight * avg_gain + max(change, 0)) / 14
            avg_loss = (prev_weight * avg_loss + max(-change, 0)) / 14
            if n >= 14:
                rsi = (
                    100 * avg_gain / (avg_gain + avg_loss)
                    if avg_gain + avg_loss
                    else 50.0
                )
                expected.append((symbol, days[n].date(), prices[n], rsi))
    assert_same_rows(charts.relative_strength_index(spark, data_dir), expected)


def test_simplified_charts(spark, data_dir):
    expected = []
    for symbol, series in closes(data_dir, HOUR).items():
        hours, log_prices = list(series), [math.log(price) for price in series.values()]
        retained_indices, segments = {0, len(hours) - 1}, [(0, len(hours) - 1)]
        while segments:
            start, end = segments.pop()
            log_return = log_prices[end] - log_prices[start]
            distances = {
                i: abs(
                    log_prices[i]
                    - log_prices[start]
                    - log_return
                    * ((hours[i] - hours[start]) / (hours[end] - hours[start]))
                )
                for i in range(start + 1, end)
            }
            max_distance = max(distances.values(), default=0)
            if max_distance > 0.05:
                split_index = min(
                    i
                    for i, distance in distances.items()
                    if distance >= max_distance - 1e-12
                )
                retained_indices.add(split_index)
                segments += [(start, split_index), (split_index, end)]
        expected += [(symbol, hours[i], series[hours[i]]) for i in retained_indices]
    assert_same_rows(charts.simplify_price_charts(spark, data_dir), expected)


def clip(prices):
    remaining, iterations = prices, 0
    while True:
        mean, stddev = fmean(remaining), pstdev(remaining)
        inliers = [
            price
            for price in remaining
            if abs(price - mean) <= 3 * stddev + 1e-9 * mean
        ]
        if len(inliers) == len(remaining):
            return mean, len(remaining), len(prices) - len(remaining), iterations
        remaining, iterations = inliers, iterations + 1


def expected_clipped_weeks(ticks):
    prices_by_symbol_week = group_by_key(
        ((symbol, floor_timestamp(ts, WEEK)), price) for _, symbol, ts, price in ticks
    )
    return [(*key, *clip(prices)) for key, prices in prices_by_symbol_week.items()]


def test_sigma_clipped_average(spark, data_dir):
    assert_same_rows(
        quality.sigma_clipped_average(spark, data_dir),
        expected_clipped_weeks(good_ticks(data_dir)),
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    prices = [0.1] * 30 + [10.0**power for power in range(1, 13)]
    ticks = [(n, "a", timestamp_at(n), price) for n, price in enumerate(prices)]
    result = sigma_clipped_weekly_means(create_df(spark, PRICE_TICKS, ticks))
    assert_same_rows(result, [("a", timestamp_at(0), 0.1, 30, 12, 12)])


def test_sigma_clipping_handles_overflow_and_underflow_of_squares(spark):
    prices_by_symbol = {
        "misread": [1.0] * 30 + [1e200],
        "tiny": [1e-300, 3e-300] * 15,
        "huge": [1.5e308] * 3,
    }
    ticks = [
        (n, symbol, timestamp_at(n), price)
        for symbol, prices in prices_by_symbol.items()
        for n, price in enumerate(prices)
    ]
    result = {
        row[0]: row[2:]
        for row in collect_rows(
            sigma_clipped_weekly_means(create_df(spark, PRICE_TICKS, ticks))
        )
    }
    expected = {
        "misread": (1.0, 30, 1, 1),
        "tiny": (2e-300, 30, 0, 0),
        "huge": (1.5e308, 3, 0, 0),
    }
    assert result == {
        symbol: pytest.approx(row, abs=0, rel=1e-9) for symbol, row in expected.items()
    }


def test_log_return_is_finite_when_close_ratio_overflows(spark):
    ticks_df = create_df(
        spark,
        PRICE_TICKS,
        [
            (n, "a", timestamp_at(n * DAY), price)
            for n, price in enumerate([1e-300, 1e300, 1e-300])
        ],
    )
    log_return = 600 * math.log(10)
    assert_same_rows(
        daily_returns(daily_closes(ticks_df)).select("log_return"),
        [(log_return,), (-log_return,)],
    )
