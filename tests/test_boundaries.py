"""Test boundary conditions of the named queries against hand-computed results."""

import math
from datetime import timedelta

import pytest

from quotemill.plans import charts, market, quality, service, stores, topic
from quotemill.sources.datasets import (
    BAR_LOG,
    DATASETS,
    HISTORY_REQUESTS,
    PRICE_TICKS,
    QUOTE_MESSAGES,
)
from quotemill.timeframes import DAY, HOUR, TIMEFRAMES, WEEK
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_parquet_file,
    payload,
    collect_rows,
)

MICROSECOND = 1e-6


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends test rows and runs a query. IDs start at 1; times are seconds from START."""

    def run_query(query, ticks=(), bars=(), requests=(), quotes=()):
        def make_window(timeframe, start):
            return {
                "start_ts": timestamp_at(start),
                "end_ts": timestamp_at(start + TIMEFRAMES[timeframe].seconds),
            }

        def make_message(symbol, event_time, price, received_time=0, extra_fields=()):
            return timestamp_at(received_time), payload(
                symbol, timestamp_at(event_time), price, **dict(extra_fields)
            )

        rows_by_dataset = {
            PRICE_TICKS.name: [
                (symbol, timestamp_at(time), price) for symbol, time, price in ticks
            ],
            BAR_LOG.name: [
                (timeframe, "a", make_window(timeframe, start), price, batch)
                for timeframe, start, price, batch in bars
            ],
            HISTORY_REQUESTS.name: [
                (timestamp_at(time), symbol, timeframe)
                for symbol, time, timeframe in requests
            ],
            QUOTE_MESSAGES.name: [make_message(*quote) for quote in quotes],
        }
        for dataset in DATASETS:
            rows_with_ids = [
                (row_id, *row)
                for row_id, row in enumerate(rows_by_dataset.get(dataset.name, ()), 1)
            ]
            append_parquet_file(dataset.path(str(tmp_path)), dataset, rows_with_ids)
        return collect_rows(query(spark, str(tmp_path)))

    return run_query


def day(offset):
    return timestamp_at(0).date() + timedelta(days=offset)


def make_daily_ticks(closes):
    """Build one tick per day from each symbol's price list, skipping days whose price is None or zero."""
    return [
        (symbol, n * DAY, price)
        for symbol, prices in closes.items()
        for n, price in enumerate(prices)
        if price
    ]


def test_lookback_is_inclusive_and_one_window_shorter_for_5min(run):
    bars = [
        (timeframe, n * TIMEFRAMES[timeframe].seconds, float(n), 0)
        for timeframe in ("1min", "5min")
        for n in (-11, -10, 0, 1)
    ]
    requests = [
        ("A", 0, "1min"),
        ("a", MICROSECOND, "1min"),
        ("a", 0, "5min"),
        ("a", -MICROSECOND, "5min"),
    ]
    expected = [
        (1, 1, "2024-03-14 00:00:00", 0.0),
        (1, 2, "2024-03-13 23:50:00", -10.0),
        (1, 3, "2024-03-13 23:49:00", -11.0),
        (2, 1, "2024-03-14 00:00:00", 0.0),
        (2, 2, "2024-03-13 23:50:00", -10.0),
        (3, 1, "2024-03-14 00:00:00", 0.0),
        (3, 2, "2024-03-13 23:10:00", -10.0),
        (4, 1, "2024-03-13 23:10:00", -10.0),
    ]
    assert_same_rows(
        run(service.serve_history_requests, bars=bars, requests=requests), expected
    )


def test_default_history_returns_latest_version_of_last_ten_daily_bars(run):
    bars = [("1d", 0, None, 7), *[("1d", -n * DAY, float(n), 0) for n in range(12)]]
    actual = run(
        service.serve_history_requests,
        bars=bars,
        requests=[("a", 0, None), (" a", 0, None), ("a", 0, "1D")],
    )
    assert_same_rows(
        actual, [(1, n + 1, f"{day(-n)} 00:00:00", float(n) or None) for n in range(10)]
    )


def test_calendar_history_lookbacks_are_exactly_60_and_365_days(run):
    yearly_cutoff = -365 * DAY
    monthly_cutoff = -60 * DAY
    price_by_time = {
        yearly_cutoff - MICROSECOND: 900,
        yearly_cutoff: 8,
        monthly_cutoff - MICROSECOND: 7,
        monthly_cutoff: 2,
        0: 0,
        MICROSECOND: 99,
    }
    ticks = [("A", time, price) for time, price in price_by_time.items()]
    actual = run(
        service.serve_history_requests,
        ticks=ticks,
        requests=[("a", 0, "1m"), ("a", 0, "1y")],
    )
    expected = [
        (1, 1, "2024-01", 2.0),
        (1, 2, "2024-03", 0.0),
        (2, 1, "2023", 8.0),
        (2, 2, "2024", 3.0),
    ]
    assert_same_rows(actual, expected)


def test_quote_is_late_when_window_end_equals_watermark(run):
    quotes = [
        ("b", 120, 1, 1),
        ("a", 59, 1, 2),
        ("a", 0, 1, 3),
        ("a", 60, 1, 4),
        ("a", 110, 1, 5),
    ]
    audit = {
        row[0]: row[2:]
        for row in run(topic.late_quote_audit, quotes=quotes)
        if row[1] == "a"
    }
    assert (audit["10s"], audit["1min"], audit["5min"]) == (
        (4, 3, 3),
        (4, 2, 1),
        (4, 0, 0),
    )


def test_price_at_request_uses_quotes_received_at_or_before_request_time(run):
    quotes = [
        ("a", 8, 1, 9),
        ("a", 11, 2, 10),
        ("a", 3, 3, 10),
        ("a", 12, 4, 10 + MICROSECOND),
    ]
    actual = run(
        service.price_at_request,
        quotes=quotes,
        requests=[("A", 10, None), ("a", 8, None)],
    )
    assert_same_rows(
        actual, [(1, 2, timestamp_at(11), 2.0, -1000), (2, None, None, None, None)]
    )


def test_twap_caps_price_duration_at_one_day_and_splits_at_midnight(run):
    ticks = [
        ("a", 18 * HOUR, 9),
        ("a", 18 * HOUR, 2),
        ("a", 45 * HOUR, 9),
        ("a", 48 * HOUR, 100),
    ]
    expected = [("a", day(0), 6.0 * HOUR, 2.0), ("a", day(1), 21.0 * HOUR, 3.0)]
    assert_same_rows(run(charts.time_weighted_average, ticks=ticks), expected)


def test_trailing_day_window_excludes_lower_bound(run):
    ticks = [("a", 0, 9), ("a", MICROSECOND, 1), ("a", DAY, 3), ("a", DAY, 5)]
    assert max(run(charts.trailing_day_statistics, ticks=ticks)) == (
        "a",
        timestamp_at(DAY),
        3,
        3.0,
        5.0,
        1.0,
    )


def test_max_drawdown_uses_earliest_peak_and_trough_on_ties(run):
    ticks = make_daily_ticks(
        {"a": [10, 10, 5, 9, 10, 5], "never back": [4, 3], "rising": [1, 1, 2]}
    )
    expected = [
        ("a", 0.5, day(0), day(2), day(4)),
        ("never back", 0.25, day(0), day(1), None),
        ("rising", 0.0, None, None, None),
    ]
    assert_same_rows(run(charts.max_drawdown, ticks=ticks), expected)


def test_forward_fill_stops_after_24_hours_or_at_last_bar(run):
    bars = run(charts.gap_filled_bars, ticks=[("a", 0, 1), ("a", 26 * HOUR, 2)])
    assert_same_rows(
        bars,
        [
            *[("a", timestamp_at(n * HOUR), 1.0, n) for n in range(25)],
            ("a", timestamp_at(26 * HOUR), 2.0, 0),
        ],
    )


def test_ohlc_breaks_timestamp_ties_by_id_and_excludes_window_end(run):
    ticks = [("a", 0, 2), ("a", 0, 9), ("a", 5, 1), ("a", 5, 3), ("a", WEEK, 7)]
    weekly_candles = [
        row[2:] for row in run(charts.ohlc_candles, ticks=ticks) if row[0] == "1w"
    ]
    assert_same_rows(
        weekly_candles,
        [
            (timestamp_at(0), 2.0, 9.0, 1.0, 3.0, 4),
            (timestamp_at(WEEK), 7.0, 7.0, 7.0, 7.0, 1),
        ],
    )


def test_frozen_run_requires_five_ticks_and_sixty_seconds(run):
    times_by_symbol = {
        "frozen": (0, 1, 1, 3, 60),
        "brief": (0, 1, 2, 3, 60 - MICROSECOND),
        "sparse": (0, 60, 120, 180),
    }
    ticks = [
        *[
            (symbol, time, 5)
            for symbol, times in times_by_symbol.items()
            for time in times
        ],
        ("frozen", 2, 0),
    ]
    assert_same_rows(
        run(quality.frozen_price_runs, ticks=ticks),
        [(1, "frozen", 5.0, timestamp_at(0), timestamp_at(60), 5)],
    )


def test_gap_of_exactly_one_day_is_not_an_outage(run):
    end = 2 * DAY + MICROSECOND
    ticks = [
        ("a", 0, 1),
        ("a", DAY, None),
        ("a", end, 1),
        ("gone", 5, 1),
        ("slow", DAY + MICROSECOND, 1),
    ]
    expected = [
        ("a", timestamp_at(DAY), timestamp_at(end), DAY),
        ("gone", timestamp_at(5), None, 2 * DAY - 5),
    ]
    assert_same_rows(run(quality.feed_outages, ticks=ticks), expected)


def test_prices_at_exactly_twice_or_half_the_median_are_not_spikes(run):
    ticks = [("a", 0, price) for price in (1.9, 2, 3, 5, 8, 8.1)]
    assert_same_rows(
        run(quality.price_spikes, ticks=ticks),
        [(1, "a", timestamp_at(0), 1.9, 4.0), (6, "a", timestamp_at(0), 8.1, 4.0)],
    )


def test_cross_rate_base_price_is_valid_for_one_hour_inclusive(run):
    ticks = [
        ("a", 0, 8),
        ("a", HOUR, 2),
        ("a", HOUR + MICROSECOND, 2),
        ("zorvanite", 0, 1),
        ("Zorvanite", 0, 4),
    ]
    rates = [(row[0], *row[3:]) for row in run(market.cross_rates, ticks=ticks)]
    assert_same_rows(
        rates, [(1, timestamp_at(0), 2.0), (2, timestamp_at(0), 0.5), (3, None, None)]
    )


def test_bands_start_at_twentieth_close_regardless_of_gaps(run):
    ticks = [("a", 2 * n * HOUR, 1 if n < 10 else 5) for n in range(20)]
    assert_same_rows(
        run(charts.moving_average_bands, ticks=ticks),
        [("a", timestamp_at(38 * HOUR), 5.0, 3.0, 7.0, -1.0)],
    )


def test_crossovers_ignore_initial_direction_and_equal_averages(run):
    ticks = make_daily_ticks({"a": [100] * 29 + [121, 79, 79]})
    assert_same_rows(
        run(charts.moving_average_crossovers, ticks=ticks),
        [("a", day(31), "down", 97.0, 99.3)],
    )


def test_volatility_window_spans_thirty_calendar_days(run):
    log_return = math.log(2)
    expected = [
        ("a", day(1), log_return, 1, None),
        ("a", day(30), -log_return, 2, log_return * math.sqrt(2 * 365)),
        ("a", day(31), 0.0, 2, log_return * math.sqrt(365 / 2)),
    ]
    assert_same_rows(
        run(
            charts.rolling_volatility,
            ticks=make_daily_ticks({"a": [1, 2, *[None] * 27, 8, 4, 4]}),
        ),
        expected,
    )


def test_vwap_uses_last_message_per_timestamp_and_only_positive_volumes(run):
    trades = [(0, 99, 99), (0, 1, 3), (1, 5, 1), (2, 9, 0), (DAY, 7, -1)]
    quotes = [
        ("a", time, price, 0, {"volume": volume}) for time, price, volume in trades
    ]
    expected = [("a", day(0), 3, 5.0, 2.0), ("a", day(1), 1, 7.0, None)]
    assert_same_rows(run(charts.volume_weighted_average, quotes=quotes), expected)


def test_tied_assets_share_rank_and_new_asset_does_not_affect_index(run):
    closes = [
        ("a", 0, 1, 3),
        ("b", 0, 1, 1),
        ("a", 1, 2, 2),
        ("b", 1, 6, 2),
        ("new", 1, 50, 1),
        ("a", 3, 9, 9),
    ]
    quotes = [
        (symbol, n * DAY, price, 0, {"capitalisation_boursiere": market_cap})
        for symbol, n, price, market_cap in closes
    ]
    ranks = [row[4:] for row in sorted(run(market.market_cap_ranking, quotes=quotes))]
    assert ranks == [
        (1, 0.75, None),
        (2, 0.25, None),
        (1, 0.4, 1),
        (1, 0.4, 2),
        (3, 0.2, None),
        (1, 1.0, None),
    ]
    expected_levels = [
        (day(0), 0, 1.0, 100.0),
        (day(1), 2, 3.0, 300.0),
        (day(3), 0, 1.0, 300.0),
    ]
    assert_same_rows(run(market.cap_weighted_index), expected_levels)


def test_top_movers_break_ties_by_symbol_and_exclude_unchanged_prices(run):
    ticks = make_daily_ticks(
        {
            **{symbol: [1, 2] for symbol in "kjihgfedcba"},
            "flat": [3, 3],
            "paused": [9, None, 1],
        }
    )
    expected = [
        (day(1), "gainer", n, symbol, 2.0, 2.0)
        for n, symbol in enumerate("abcdefghij", 1)
    ]
    assert_same_rows(run(market.top_daily_movers, ticks=ticks), expected)


def test_beta_requires_ten_paired_returns(run):
    ticks = make_daily_ticks(
        {
            "zorvanite": [1, 2] * 5 + [1],
            "a": [1, 4] * 5 + [1],
            "flat": [3] * 11,
            "short": [1, 4] * 5,
        }
    )
    assert_same_rows(
        run(market.market_beta, ticks=ticks),
        [("a", 10, 0.0, 2.0, 1.0), ("flat", 10, 0.0, 0.0, None)],
    )


def test_variation_baseline_is_latest_tick_at_or_before_horizon(run):
    ticks = [("a", -2 * DAY, 1), ("a", -HOUR, 2), ("a", MICROSECOND - HOUR, 9)]
    actual = run(market.recomputed_variations, ticks=ticks, quotes=[("a", 0, 3)])
    assert_same_rows(
        [(row[1], row[5]) for row in actual],
        [("1h", 50.0), ("24h", 200.0), ("7d", None)],
    )


def test_bias_is_reported_only_for_days_with_zero_prices(run):
    ticks = [
        ("a", 0, 0),
        ("a", 1, -2),
        ("a", 2, 8),
        ("a", 3, math.nan),
        ("a", DAY, 0),
        ("a", 2 * DAY, 1),
    ]
    expected = [("a", day(0), 3, 1, 2.0, 3.0), ("a", day(1), 1, 1, 0.0, None)]
    assert_same_rows(run(quality.zero_price_bias, ticks=ticks), expected)


def test_null_price_bar_is_not_a_gap_and_does_not_fall_back_to_older_bar(run):
    bars = [
        ("10s", 0, 1.0, 0),
        ("10s", 10, None, 0),
        ("10s", 30, None, 0),
        ("1min", 0, 2.0, 0),
    ]
    assert run(stores.missing_bar_ranges, bars=bars) == [
        ("10s", "a", timestamp_at(20), timestamp_at(30), 1)
    ]
    assert run(service.latest_bars_wide) == [("a", None, 2.0, *[None] * 6)]


def test_peek_returns_messages_received_strictly_after_request(run):
    quotes = [("a", 0, 1, received_time) for received_time in (0, *[MICROSECOND] * 11)]
    actual = run(
        service.peek_next_messages,
        quotes=quotes,
        requests=[("other", 0, "10s"), ("a", 0, "5min")],
    )
    assert sorted(row[:3] for row in actual) == [
        (1, position, position + 1) for position in range(1, 11)
    ]


def test_logo_history_orders_by_event_time_and_adds_version_on_revert(run):
    quotes = [
        ("a", time, 0, 0, {"logo": logo})
        for time, logo in ((0, "x"), (9, "x"), (5, "z"), (5, "y"), (6, "y"))
    ]
    expected = [
        ("a", 1, "x", timestamp_at(0), timestamp_at(5)),
        ("a", 2, "y", timestamp_at(5), timestamp_at(9)),
        ("a", 3, "x", timestamp_at(9), None),
    ]
    assert_same_rows(run(topic.logo_history, quotes=quotes), expected)


def test_dedupe_keeps_last_valid_tick_per_timestamp(run):
    ticks = [
        ("A", 0, 1),
        ("a", 0, 2),
        ("a", 0, 0),
        ("a", MICROSECOND, 3),
        ("a", MICROSECOND, 3),
    ]
    expected = [
        ("a", timestamp_at(0), 2, 2.0, 2, True),
        ("a", timestamp_at(MICROSECOND), 5, 3.0, 2, False),
    ]
    assert_same_rows(run(stores.dedupe_price_ticks, ticks=ticks), expected)
