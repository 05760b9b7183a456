"""GARCH(1,1) volatility of each asset's daily returns (Bollerslev, 1986)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.numbers import clip
from quotemill.operators.closes import RETURN_LIMIT, apply_per_symbol
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Coarse-to-fine grid search over alpha and beta, in thousandths. Each pass refines around the best pair.
_PARAMETER_SCALE = 1000
_SEARCH_STEPS = (50, 10, 2)
_FIT_COLUMNS = ("omega", "alpha", "beta", "loss", "next_volatility")


def _select_best_candidate(
    squared_returns: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, list[float]]:
    """Return the (alpha, beta) candidate with the lowest loss and its fit. Omega is set by variance targeting."""
    alpha, beta = candidates.T / _PARAMETER_SCALE
    omega = squared_returns.mean() * (1 - alpha - beta)
    variance = np.empty((len(squared_returns) + 1, len(candidates)))
    variance[0], variance[1:] = (
        squared_returns.mean(),
        omega + alpha * squared_returns[:, None],
    )
    for current_variance, next_variance in zip(variance, variance[1:]):
        next_variance += beta * current_variance
    loss = (np.log(variance[:-1]) + squared_returns[:, None] / variance[:-1]).mean(
        axis=0
    )
    best = loss.argmin()
    return candidates[best], [
        omega[best],
        alpha[best],
        beta[best],
        loss[best],
        np.sqrt(variance[-1, best]),
    ]


def _fit_series(series: pa.Table, least_returns: int) -> pa.Table:
    squared_returns = series["log_return"].to_numpy() ** 2
    fits = np.empty((0, len(_FIT_COLUMNS)))
    if len(squared_returns) >= least_returns and squared_returns.mean() > 0:
        center = np.zeros(2, int)
        radius = _PARAMETER_SCALE
        for step in _SEARCH_STEPS:
            offsets = np.arange(-radius, radius + 1, step)
            grid = center + np.stack(np.meshgrid(offsets, offsets), axis=-1).reshape(
                -1, 2
            )
            center, best_fit = _select_best_candidate(
                squared_returns,
                grid[(grid >= 0).all(axis=1) & (grid.sum(axis=1) < _PARAMETER_SCALE)],
            )
            radius = step
        fits = np.array([best_fit])
    metadata = {
        "symbol": series["symbol"][: len(fits)],
        "returns_used": np.full(len(fits), len(squared_returns), np.int32),
    }
    return pa.table({**metadata, **dict(zip(_FIT_COLUMNS, fits.T))})


def fit_garch(returns: DataFrame, least_returns: int = 30) -> DataFrame:
    """Fit GARCH(1,1) and forecast next-day volatility per symbol, skipping those with too few or all-zero returns.

    `loss` is the mean of ln v + r^2 / v over the clipped returns r and their conditional variances v.
    """
    series = returns.select(
        "symbol", "day", clip(col("log_return"), RETURN_LIMIT).alias("log_return")
    )
    schema = "symbol string, returns_used int, " + ", ".join(
        f"{name} double" for name in _FIT_COLUMNS
    )
    return apply_per_symbol(
        series, "day", partial(_fit_series, least_returns=least_returns), schema
    )
