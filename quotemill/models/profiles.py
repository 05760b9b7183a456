"""Risk profiles: k-means clustering of assets by median absolute return and share of up days.

Multiple restarts run on a fixed-size grid summary of the assets. The best run is then refined on the full
dataset, with one Spark aggregation per iteration, until the cluster assignments converge.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    median,
    stddev_pop,
    struct,
)

FEATURES = ("typical_move", "up_share")
# The grid summary has at most (GRID_STEPS + 1) ** 2 cells.
GRID_STEPS = 128
RESTARTS = 32

_CONVERGENCE_TOLERANCE = 1e-9
_MAX_SUMMARY_ITERATIONS = 100


@dataclass(frozen=True)
class Profiles:
    """Feature standardisation parameters and cluster centroids in standardised units."""

    means: tuple[float, ...] = (0.0, 0.0)
    deviations: tuple[float, ...] = (0.0, 0.0)
    centres: tuple[tuple[float, ...], ...] = ((0.0, 0.0),)

    def coordinates(self) -> list[Column]:
        """Return the standardised feature columns. Constant features map to 0."""
        scales = zip(FEATURES, self.means, self.deviations)
        return [
            (col(name) - mean) / std if std else lit(0.0) for name, mean, std in scales
        ]

    def nearest(self) -> Column:
        """Return a struct with the nearest `cluster` and the squared `distance` to its centroid."""
        point = self.coordinates()
        distances = [
            sum(F.pow(x - c, 2) for x, c in zip(point, centroid))
            for centroid in self.centres
        ]
        candidates = [
            struct(d.alias("distance"), lit(i).alias("cluster"))
            for i, d in enumerate(distances)
        ]
        return array_min(array(*candidates))


def compute_asset_features(returns: DataFrame, least_returns: int = 10) -> DataFrame:
    """Compute each symbol's median absolute daily return and share of up days."""
    return (
        returns.groupBy("symbol")
        .agg(
            count("*").alias("returns"),
            median(F.abs("log_return")).alias("typical_move"),
            avg((col("log_return") > 0).cast("int")).alias("up_share"),
        )
        .filter(col("returns") >= least_returns)
        .drop("returns")
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def _cluster_cells(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid cells and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    centroids, init_weights = points[:0], weights
    while len(centroids) < n_clusters and init_weights.any():
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=init_weights / init_weights.sum())],
            ]
        )
        init_weights = weights * _squared_distances(points, centroids).min(axis=1)
    for _ in range(_MAX_SUMMARY_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids, prev_centroids = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return weights @ _squared_distances(points, centroids).min(axis=1), centroids


def _group_means(
    assets: DataFrame, profiles: Profiles, group_key: Column
) -> np.ndarray:
    """Return one row per group, sorted by key: its count followed by its standardised feature means."""
    means = assets.groupBy(group_key.alias("group")).agg(
        count("*"), *map(avg, profiles.coordinates())
    )
    return np.array([row[1:] for row in sorted(means.collect())], dtype=float)


def _with_centres(profiles: Profiles, centroids: np.ndarray) -> Profiles:
    return replace(profiles, centres=tuple(map(tuple, centroids.tolist())))


def fit_profiles(assets: DataFrame, n_clusters: int = 4) -> Profiles:
    """Fit `n_clusters` non-empty clusters to the assets, or one per distinct point if there are fewer."""
    summaries = [
        array(avg(name), stddev_pop(name), F.min(name), F.max(name))
        for name in FEATURES
    ]
    means, stds, lows, highs = zip(*assets.agg(*summaries).first())
    if means[0] is None:
        return Profiles()
    profiles = Profiles(
        means,
        tuple(std if low < high else 0.0 for std, low, high in zip(stds, lows, highs)),
    )

    ranges = zip(FEATURES, lows, highs)
    bins = [
        floor((col(name) - low) / (high - low or 1.0) * GRID_STEPS)
        for name, low, high in ranges
    ]
    cells = _group_means(assets, profiles, array(*bins))
    runs = [
        _cluster_cells(cells[:, 1:], cells[:, 0], n_clusters, seed)
        for seed in range(RESTARTS)
    ]
    centroids = min(runs, key=lambda run: run[0])[1]
    while True:
        profiles = _with_centres(profiles, centroids)
        new_centroids = _group_means(assets, profiles, profiles.nearest()["cluster"])[
            :, 1:
        ]
        if (
            new_centroids.shape != centroids.shape
            or np.abs(new_centroids - centroids).max() > _CONVERGENCE_TOLERANCE
        ):
            centroids = new_centroids
        elif len(centroids) < n_clusters and (
            farthest := _farthest_point(assets, profiles)
        ):
            centroids = np.vstack([centroids, farthest])
        else:
            return replace(profiles, centres=tuple(sorted(profiles.centres)))


def _farthest_point(assets: DataFrame, profiles: Profiles) -> list[float] | None:
    """Return the point farthest from its centroid to seed a missing cluster, or None if all lie on a centroid."""
    distance, *point = assets.agg(
        F.max(array(profiles.nearest()["distance"], *profiles.coordinates()))
    ).first()[0]
    return point if distance > _CONVERGENCE_TOLERANCE**2 else None
