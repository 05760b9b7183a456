"""Next-day return models pooled across all assets: linear for the return, logistic for its direction.

Both are fitted by Newton's method. Each iteration is one Spark aggregation that returns about a dozen sums.
The linear model is solved exactly in one pass, and the logistic model converges in a few.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from quotemill.functions.numbers import clip
from quotemill.operators.closes import RETURN_LIMIT, previous_day_value
from quotemill.operators.medians import exact_medians
from quotemill.sources.scratch import materialize

# L2 regularization strength, relative to the summed loss. The intercept is not penalized.
L2_PENALTY = 0.01
FEATURES = ("own_return", "market_return")

_MIN_STEP = 1e-7


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each of the two features."""

    intercept: float = 0.0
    own_return: float = 0.0
    market_return: float = 0.0

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        return sum(
            (getattr(self, name) * col(name) for name in FEATURES), lit(self.intercept)
        )


class _Loss(NamedTuple):
    """Per-example loss and its first and second derivatives with respect to the score."""

    value: Column
    slope: Column
    curvature: Column


def build_examples(returns: DataFrame) -> DataFrame:
    """Build examples with lagged features, keeping rows whose symbol also has a return on the previous day.

    `own_return` is the symbol's previous-day return, and `market_return` is that day's median across all symbols.
    """
    returns = materialize(
        returns.withColumn(
            "own_return", clip(previous_day_value("log_return"), RETURN_LIMIT)
        )
    )
    market_returns = exact_medians(returns, ["day"], "log_return").select(
        date_add("day", 1).alias("day"),
        clip(col("median"), RETURN_LIMIT).alias("market_return"),
    )
    # Market returns have one row per calendar day, so they are small enough to broadcast.
    return materialize(
        returns.filter(col("own_return").isNotNull()).join(
            broadcast(market_returns), "day"
        )
    )


def _newton_step(
    train: DataFrame, loss_fn: Callable[[Column], _Loss], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the regularized loss and the Newton step at `weights`."""
    loss = loss_fn(LinearModel(*weights.tolist()).score())
    inputs = [lit(1.0), *map(col, FEATURES)]
    num_weights = len(inputs)
    terms = [col("value"), *[col("slope") * x for x in inputs]]
    terms += [col("curvature") * x * y for x in inputs for y in inputs]
    sums = np.array(
        [
            s or 0.0
            for s in train.withColumns(loss._asdict()).agg(*map(F.sum, terms)).first()
        ]
    )
    ridge = L2_PENALTY * np.diag([0.0] + [1.0] * len(FEATURES))
    gradient = sums[1 : num_weights + 1] + 2 * ridge @ weights
    hessian = sums[num_weights + 1 :].reshape(num_weights, num_weights) + 2 * ridge
    return (
        sums[0] + weights @ ridge @ weights,
        -np.linalg.pinv(hessian, hermitian=True) @ gradient,
    )


def fit_return_regression(train: DataFrame) -> LinearModel:
    """Fit a ridge regression on clipped returns. An empty training set yields a model that predicts zero."""

    def squared_error(score: Column) -> _Loss:
        error = score - clip(col("log_return"), RETURN_LIMIT)
        return _Loss(error * error, 2 * error, lit(2.0))

    _, weights = _newton_step(train, squared_error, np.zeros(1 + len(FEATURES)))
    return LinearModel(*weights.tolist())


def evaluate_return_regression(
    holdout: DataFrame, model: LinearModel
) -> dict[str, float | None]:
    """Compute the RMSE on clipped returns for the model and a no-change baseline."""
    actual = clip(col("log_return"), RETURN_LIMIT)
    errors = {"rmse": actual - model.score(), "no_change_rmse": actual}
    metrics = [sqrt(avg(error * error)).alias(name) for name, error in errors.items()]
    return holdout.agg(count("*").alias("examples"), *metrics).first().asDict()


def is_positive_return() -> Column:
    """Return the direction model's label: whether the log return is positive."""
    return col("log_return") > 0


def sigmoid(score: Column) -> Column:
    """Apply the logistic function to `score`."""
    return 1 / (1 + exp(-score))


def _log_loss(score: Column) -> _Loss:
    negative_margin = when(is_positive_return(), -score).otherwise(score)
    value = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(score)))
    p = sigmoid(score)
    return _Loss(value, p - is_positive_return().cast("int"), p * (1 - p))


def fit_base_rate(train: DataFrame) -> LinearModel | None:
    """Fit an intercept-only model of the positive return rate, or return None if either class is missing."""
    positives, negatives = train.agg(
        count_if(is_positive_return()), count_if(~is_positive_return())
    ).first()
    return (
        LinearModel(math.log(positives / negatives))
        if positives and negatives
        else None
    )


def fit_direction(train: DataFrame, initial_model: LinearModel) -> LinearModel:
    """Fit a regularized logistic regression of `is_positive_return`, halving any step that increases the loss."""
    weights = np.array(
        [initial_model.intercept, *(getattr(initial_model, name) for name in FEATURES)]
    )
    loss, step = _newton_step(train, _log_loss, weights)
    while np.abs(step).max() > _MIN_STEP:
        trial_loss, trial_step = _newton_step(train, _log_loss, weights + step)
        if trial_loss <= loss * (1 + 1e-12):
            weights = weights + step
            loss = trial_loss
            step = trial_step
        else:
            step = step / 2
    return LinearModel(*(weights + step).tolist())


def evaluate_direction(
    holdout: DataFrame, model: LinearModel, base_rate: LinearModel
) -> dict[str, float | None]:
    """Compute the mean log loss for the model and the base-rate baseline."""
    models = {"log_loss": model, "base_rate_log_loss": base_rate}
    metrics = [
        avg(_log_loss(candidate.score()).value).alias(name)
        for name, candidate in models.items()
    ]
    return holdout.agg(count("*").alias("examples"), *metrics).first().asDict()
