"""Gradient-boosted trees that are fitted to a bounded sample and applied as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with `feature` <= `limit` to `low`, others to `high`. A float is a leaf value."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_split = None
    best_gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + _MIN_SPLIT_GAIN
    for feature, values in enumerate(features.T if depth else ()):
        low_grad = np.bincount(values, gradient).cumsum()
        low_hess = np.bincount(values, hessian).cumsum()
        gains = low_grad**2 / (low_hess + _L2_PENALTY) + (
            grad_sum - low_grad
        ) ** 2 / (hess_sum - low_hess + _L2_PENALTY)
        if gains.max() > best_gain:
            best_split = (feature, int(gains.argmax()))
            best_gain = gains.max()
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(
                features[mask], gradient[mask], hessian[mask], depth - 1, learning_rate
            )
            for mask in (is_low, ~is_low)
        ),
    )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({features}[{tree.feature}] <= {tree.limit}, {_tree_to_sql(tree.low, features)}, {_tree_to_sql(tree.high, features)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to log odds. Features must be small non-negative integers."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int,
        depth: int,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit `count` trees, each a Newton step on the logistic loss."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(count):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features, probs - labels, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def margin_sql(self, features: str) -> str:
        """Return a SQL expression that computes the log odds from a feature array."""
        return " + ".join(_tree_to_sql(tree, features) for tree in self.trees)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log odds, using held-out rows (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
