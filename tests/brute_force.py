"""Pure-Python reference implementations of closing prices and returns, for testing the code built on them."""

import math
from datetime import timedelta
from functools import cache

from quotemill.sources.datasets import PRICE_TICKS
from quotemill.timeframes import DAY
from tests.support import floor_timestamp, read_dataset_rows


@cache
def good_ticks(data_dir):
    return [
        (tick_id, symbol.lower(), ts, price)
        for tick_id, symbol, ts, price in read_dataset_rows(data_dir, PRICE_TICKS)
        if None not in (symbol, ts, price) and 0 < price < math.inf
    ]


@cache
def closes(data_dir, seconds):
    """Return each symbol's closing price per window, in chronological order."""
    closes_by_symbol = {}
    for _, symbol, ts, price in sorted(
        good_ticks(data_dir), key=lambda tick: (tick[2], tick[0])
    ):
        closes_by_symbol.setdefault(symbol, {})[floor_timestamp(ts, seconds)] = price
    return closes_by_symbol


@cache
def returns(data_dir):
    """Compute each symbol's daily log returns in chronological order, omitting symbols that have none."""
    returns_by_symbol = {}
    for symbol, daily_closes in closes(data_dir, DAY).items():
        for day, close in daily_closes.items():
            if previous_close := daily_closes.get(day - timedelta(days=1)):
                returns_by_symbol.setdefault(symbol, {})[day.date()] = math.log(
                    close / previous_close
                )
    return returns_by_symbol
