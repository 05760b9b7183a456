"""Technical indicators over each symbol's hourly or daily closes."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    last,
    row_number,
    stddev_pop,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from quotemill.operators.closes import apply_per_symbol
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Tolerance for treating two moving averages as equal, relative to the slow average.
TREND_TOLERANCE = 1e-9
# Tolerance for treating two point-to-line distances as equal. Ties go to the earlier point.
DISTANCE_TOLERANCE = 1e-12


def bollinger_bands(
    hourly: DataFrame, periods: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the moving average of `periods` hourly closes, with bands `num_std` standard deviations around it."""
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    rolling_window = symbol_window.rowsBetween(1 - periods, 0)
    return (
        hourly.withColumns(
            {
                "number": row_number().over(symbol_window),
                "sma": avg("close").over(rolling_window),
                "width": num_std * stddev_pop("close").over(rolling_window),
            }
        )
        .where(col("number") >= periods)
        .withColumns(
            {
                "upper_band": col("sma") + col("width"),
                "lower_band": col("sma") - col("width"),
            }
        )
        .select("symbol", "hour_start", "close", "sma", "upper_band", "lower_band")
    )


def crossovers(
    daily: DataFrame, fast_periods: int = 7, slow_periods: int = 30
) -> DataFrame:
    """Return the days on which the fast moving average of the close crosses the slow one."""
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    spread = col("fast") - col("slow")
    tolerance = TREND_TOLERANCE * col("slow")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumns(
            {
                "number": row_number().over(symbol_window),
                "fast": avg("close").over(
                    symbol_window.rowsBetween(1 - fast_periods, 0)
                ),
                "slow": avg("close").over(
                    symbol_window.rowsBetween(1 - slow_periods, 0)
                ),
            }
        )
        .where(col("number") >= slow_periods)
        .withColumn(
            "direction",
            when(spread > tolerance, "up").when(-spread > tolerance, "down"),
        )
        .withColumn(
            "previous", last("direction", ignorenulls=True).over(preceding_window)
        )
        .where(col("direction") != col("previous"))
        .select("symbol", "day", "direction", "fast", "slow")
    )


def annualised_volatility(returns: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the annualised volatility of daily returns over a rolling window of `window_days` calendar days."""
    rolling_window = (
        Window.partitionBy("symbol")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    return returns.withColumn("day_number", unix_date("day")).select(
        "symbol",
        "day",
        "log_return",
        count("*").over(rolling_window).cast("int").alias("returns_used"),
        (stddev_samp("log_return").over(rolling_window) * math.sqrt(365)).alias(
            "volatility"
        ),
    )


def max_drawdowns(daily: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery days."""
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    unbounded_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = struct((col("close") / col("peak")).alias("ratio"), "day", "peak")
    at_or_above_peak = (col("worst.ratio") < 1) & (col("close") >= col("worst.peak"))
    return (
        daily.withColumn(
            "peak",
            F.max("close").over(
                symbol_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("worst", F.min(drawdown).over(unbounded_window))
        .groupBy("symbol")
        .agg(
            (1 - F.min("worst.ratio")).alias("drawdown"),
            F.min(when(at_or_above_peak, col("day"))).alias("peak_day"),
            F.min(when(at_or_above_peak, col("worst.day"))).alias("trough_day"),
            F.min(
                when(at_or_above_peak & (col("day") > col("worst.day")), col("day"))
            ).alias("recovery_day"),
        )
    )


def _ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the exponential moving average with smoothing factor `alpha`, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _compute_ema_signals(series: pa.Table) -> pa.Table:
    close = series["close"].to_numpy()
    fast = _ema(close, 2 / 13)
    slow = _ema(close, 2 / 27)
    indicators = {
        "ema_12": fast,
        "ema_26": slow,
        "trend_ratio": fast / slow,
        "signal": _ema(fast / slow, 2 / 10),
    }
    return pa.table(
        {"symbol": series["symbol"], "hour_start": series["hour_start"], **indicators}
    )


def ema_signals(hourly: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period EMAs, their ratio, and the signal line (the ratio's 9-period EMA)."""
    schema = "symbol string, hour_start timestamp, ema_12 double, ema_26 double, trend_ratio double, signal double"
    return apply_per_symbol(hourly, "hour_start", _compute_ema_signals, schema)


def _compute_rsi(series: pa.Table, periods: int) -> pa.Table:
    def wilder_smooth(values: np.ndarray) -> np.ndarray:
        if len(values) < periods:
            return values[:0]
        return _ema(np.append(values[:periods].mean(), values[periods:]), 1 / periods)

    change = np.diff(series["close"].to_numpy())
    avg_gain = wilder_smooth(np.maximum(change, 0))
    avg_loss = wilder_smooth(np.maximum(-change, 0))
    rsi = np.divide(
        100 * avg_gain,
        avg_gain + avg_loss,
        out=np.full(len(avg_gain), 50.0),
        where=avg_gain + avg_loss > 0,
    )
    return series.slice(len(series) - len(rsi)).append_column("rsi", pa.array(rsi))


def wilder_rsi(daily: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index, starting once a symbol has `periods` close-to-close changes."""
    schema = "symbol string, day date, close double, rsi double"
    return apply_per_symbol(
        daily.select("symbol", "day", "close"),
        "day",
        partial(_compute_rsi, periods=periods),
        schema,
    )


def _douglas_peucker(series: pa.Table, tolerance: float) -> pa.Table:
    """Simplify a series, splitting all segments at once per iteration. Segments within `tolerance` are not revisited."""
    time = series["hour_start"].cast(pa.int64()).to_numpy()
    log_close = np.log(series["close"].to_numpy())
    vertices = np.unique([0, len(time) - 1])
    pending = np.arange(1, len(time) - 1)
    while len(pending):
        segment_ids = np.searchsorted(vertices, pending)
        left = vertices[segment_ids - 1]
        right = vertices[segment_ids]
        fraction = (time[pending] - time[left]) / (time[right] - time[left])
        distance = np.abs(
            log_close[pending]
            - log_close[left]
            - fraction * (log_close[right] - log_close[left])
        )
        is_segment_start = np.diff(segment_ids, prepend=0) > 0
        max_distance = np.maximum.reduceat(distance, np.flatnonzero(is_segment_start))[
            np.cumsum(is_segment_start) - 1
        ]
        needs_split = max_distance > tolerance
        candidates = np.flatnonzero(
            needs_split & (distance >= max_distance - DISTANCE_TOLERANCE)
        )
        split_idx = candidates[np.diff(segment_ids[candidates], prepend=0) > 0]
        needs_split[split_idx] = False
        vertices = np.sort(np.append(vertices, pending[split_idx]))
        pending = pending[needs_split]
    return series.take(vertices)


def simplified_lines(hourly: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Downsample closes with Ramer-Douglas-Peucker, keeping the log-scale line within `tolerance` of every close."""
    closes = hourly.select("symbol", "hour_start", "close")
    schema = "symbol string, hour_start timestamp, close double"
    return apply_per_symbol(
        closes, "hour_start", partial(_douglas_peucker, tolerance=tolerance), schema
    )
