"""Detect low- and high-volatility market regimes with a two-state hidden Markov model (Hamilton, 1989).

Returns for all assets are aggregated to one row per calendar day. The model is fitted to that series, whose
length does not depend on the number of assets or ticks.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    percentile_approx,
    when,
)

from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)
log = logging.getLogger(__name__)

# The quantile sketch has a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-5
# Asset returns are correlated, so cap the number of independent observations a day can count as.
_MAX_GAMMA_SHAPE = 10
# Winsorize daily volatility at this quantile so that a few outlier days cannot form their own regime.
_OUTLIER_QUANTILE = 0.95
# Cap gaps between days at this length; by then the chain is effectively independent of its earlier state.
_MEMORY_DAYS = 365
# Pseudocounts added to the transition counts. The diagonal dominates because regimes tend to persist.
_TRANSITION_PRIOR = np.array([[9.0, 1.0], [1.0, 9.0]])


def compute_daily_market_stats(returns: DataFrame) -> DataFrame:
    """Compute each day's number of `assets`, median return and median non-zero absolute return."""
    abs_return = nullif(F.abs("log_return"), lit(0.0))
    return returns.groupBy("day").agg(
        count("*").alias("assets"),
        percentile_approx("log_return", 0.5, PERCENTILE_ACCURACY).alias(
            "market_return"
        ),
        coalesce(
            percentile_approx(abs_return, 0.5, PERCENTILE_ACCURACY), lit(0.0)
        ).alias("typical_move"),
    )


def _forward_backward(
    likelihood: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior state probabilities and the expected transition counts."""
    forward = np.empty_like(likelihood)
    backward = np.ones_like(likelihood)
    prior = np.full(2, 0.5)
    for day, emission in enumerate(likelihood):
        forward[day] = prior * emission / (prior @ emission)
        prior = forward[day] @ transition
    for day in range(len(likelihood) - 1, 0, -1):
        beta = transition @ (likelihood[day] * backward[day])
        backward[day - 1] = beta / beta.sum()
    joint = forward[:-1, :, None] * transition * (likelihood * backward)[1:, None, :]
    posterior = forward * backward
    return posterior / posterior.sum(axis=1, keepdims=True), (
        joint / joint.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)


def _fit_regime_probabilities(
    volatility: np.ndarray, gamma_shape: np.ndarray
) -> np.ndarray:
    """Fit a two-state HMM with Baum-Welch and return each day's probability of the high-volatility state.

    Daily `volatility` is gamma distributed around its state's mean. `gamma_shape` is the shape parameter: low for
    days with few assets and 0 for uninformative days.
    """
    observed = volatility[gamma_shape > 0]
    if len(np.unique(observed)) < 2:
        return np.zeros(len(volatility))
    volatility = np.minimum(
        volatility, np.quantile(np.unique(observed), _OUTLIER_QUANTILE)
    )
    is_high = volatility > np.average(volatility, weights=gamma_shape)
    posterior = np.stack([~is_high, is_high], axis=1).astype(float)
    transition_counts = np.zeros((2, 2))
    for _ in range(_MAX_ITERATIONS):
        weights = (posterior + 1e-12) * gamma_shape[:, None]
        means = volatility @ weights / weights.sum(axis=0)
        neg_log_likelihood = gamma_shape[:, None] * (
            volatility[:, None] / means + np.log(means)
        )
        likelihood = np.exp(
            neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood
        )
        counts = transition_counts + _TRANSITION_PRIOR
        prev_posterior = posterior
        posterior, transition_counts = _forward_backward(
            likelihood, counts / counts.sum(axis=1, keepdims=True)
        )
        if np.abs(posterior - prev_posterior).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning(
            "The fit of the regimes has not settled after %d steps; using the last one",
            _MAX_ITERATIONS,
        )
    return posterior[:, means.argmax()]


def _add_regime_probability(days: pa.Table) -> pa.Table:
    days = days.sort_by("day")
    epoch_days = days["day"].cast(pa.int32()).to_numpy()
    day_idx = np.minimum(
        np.diff(epoch_days, prepend=epoch_days[0]), _MEMORY_DAYS
    ).cumsum()
    volatility, n_assets = np.zeros((2, day_idx.max() + 1))
    volatility[day_idx], n_assets[day_idx] = (
        days["typical_move"].to_numpy(),
        days["assets"].to_numpy(),
    )
    gamma_shape = np.minimum(n_assets, _MAX_GAMMA_SHAPE) * (volatility > 0)
    return days.append_column(
        "storm_probability",
        pa.array(_fit_regime_probabilities(volatility, gamma_shape)[day_idx]),
    )


def detect_daily_regimes(returns: DataFrame) -> DataFrame:
    """Return daily market stats, the high-volatility probability given all days, and the most likely `regime`."""
    schema = "day date, assets bigint, market_return double, typical_move double, storm_probability double"
    days = (
        compute_daily_market_stats(returns)
        .groupBy()
        .applyInArrow(_add_regime_probability, schema)
    )
    return days.withColumn(
        "regime", when(col("storm_probability") > 0.5, "stormy").otherwise("calm")
    )
