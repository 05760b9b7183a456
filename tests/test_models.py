"""Test fitted models against closed-form solutions, optimality conditions and synthetic ground truth."""

import json
import math
import random
from datetime import date, timedelta
from statistics import fmean, median

import numpy as np
import pytest

from quotemill.jobs import training
from quotemill.models.anomalies import score_anomalies
from quotemill.models.profiles import fit_profiles
from quotemill.models.regimes import detect_daily_regimes
from quotemill.models.returns import fit_base_rate, fit_direction
from quotemill.operators.market import lagged_market_correlations
from quotemill.operators.messages import decode_quotes
from quotemill.plans import learning
from quotemill.sources.datasets import PRICE_TICKS, QUOTE_MESSAGES
from quotemill.timeframes import DAY, HOUR
from tests.brute_force import closes, returns
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_parquet_file,
    create_df,
    group_by_key,
    payload,
    collect_rows,
    read_dataset_rows,
)

SPLIT_DATE = date(2024, 1, 1)
RIDGE = np.diag([0, 0.01, 0.01])


def clip(value):
    return min(max(value, -0.5), 0.5)


def load_train_test_split(data_dir):
    """Return training features, training returns, and test rows as (symbol, day, features, return)."""
    series = returns(data_dir)
    market_returns = {
        day: median(values)
        for day, values in group_by_key(
            p for s in series.values() for p in s.items()
        ).items()
    }
    rows = [
        (
            symbol,
            day,
            np.array(
                [1, clip(daily_returns[prev_day]), clip(market_returns[prev_day])]
            ),
            value,
        )
        for symbol, daily_returns in series.items()
        for day, value in daily_returns.items()
        if (prev_day := day - timedelta(days=1)) in daily_returns
    ]
    train_rows = [row for row in rows if row[1] < SPLIT_DATE]
    return (
        np.array([row[2] for row in train_rows]),
        np.array([row[3] for row in train_rows]),
        [r for r in rows if r[1] >= SPLIT_DATE],
    )


def logistic_gradient(features, labels, weights):
    return (
        features.T @ (1 / (1 + np.exp(-features @ weights)) - labels)
        + 2 * RIDGE @ weights
    )


def test_forecast_matches_ridge_solution(spark, data_dir):
    train_features, train_returns, test_rows = load_train_test_split(data_dir)
    weights = np.linalg.solve(
        train_features.T @ train_features + RIDGE,
        train_features.T @ train_returns.clip(-0.5, 0.5),
    )
    close = {
        (s, day.date()): price
        for s, daily_closes in closes(data_dir, DAY).items()
        for day, price in daily_closes.items()
    }
    expected = [
        (
            symbol,
            day,
            close[symbol, day],
            close[symbol, day - timedelta(days=1)] * math.exp(features @ weights),
        )
        for symbol, day, features, _ in test_rows
    ]
    assert_same_rows(learning.next_day_price_forecast(spark, data_dir), expected)


def test_direction_model_converges_to_minimum_loss(spark, data_dir, tmp_path):
    train_features, train_returns, test_rows = load_train_test_split(data_dir)
    training.train_direction(
        spark, PRICE_TICKS.path(data_dir), str(tmp_path), SPLIT_DATE
    )
    weights = np.array(
        list(training.load_fit(spark, str(tmp_path))["parameters"].values())
    )
    assert (
        np.abs(logistic_gradient(train_features, train_returns > 0, weights)).max()
        < 1e-8
    )
    expected = [
        (s, day, log_return > 0, 1 / (1 + math.exp(-features @ weights)))
        for s, day, features, log_return in test_rows
    ]
    assert_same_rows(learning.price_direction_classifier(spark, data_dir), expected)


def test_direction_model_on_separable_examples(spark):
    rows = [
        (sign * magnitude, 0.0, sign * 0.1)
        for sign in (1, -1)
        for magnitude in (0.01, 0.3, 0.5)
    ] * 200
    train_df = spark.createDataFrame(
        rows, "own_return double, market_return double, log_return double"
    ).cache()
    weights = np.array(
        list(vars(fit_direction(train_df, fit_base_rate(train_df))).values())
    )
    features = np.array(
        [(1, own_return, market_return) for own_return, market_return, _ in rows]
    )
    assert np.abs(logistic_gradient(features, features[:, 1] > 0, weights)).max() < 1e-8


def test_saved_forecast_reports_test_set_error(spark, sample_dir, tmp_path):
    training.train_forecast(
        spark, PRICE_TICKS.path(sample_dir), str(tmp_path), SPLIT_DATE
    )
    fit = training.load_fit(spark, str(tmp_path))
    test_rows = load_train_test_split(sample_dir)[2]
    weights = np.array(list(fit["parameters"].values()))
    assert fit["evaluation"] == pytest.approx(
        {
            "examples": len(test_rows),
            "rmse": math.sqrt(
                fmean(
                    (clip(log_return) - features @ weights) ** 2
                    for _, _, features, log_return in test_rows
                )
            ),
            "no_change_rmse": math.sqrt(
                fmean(clip(log_return) ** 2 for *_, log_return in test_rows)
            ),
        }
    )


def test_models_beat_baselines_when_assets_lag_market_by_one_day(spark, tmp_path):
    rng = random.Random(5)
    market_log_prices = np.cumsum([rng.gauss(0, 0.03) for _ in range(301)])

    def simulate_price(asset, day):
        return math.exp(market_log_prices[day - (asset < 4)] + rng.gauss(0, 0.002))

    ticks = [
        (
            asset * 1000 + day,
            f"asset {asset}",
            timestamp_at((day - 250) * DAY),
            simulate_price(asset, day),
        )
        for asset in range(9)
        for day in range(1, 301)
    ]
    ticks_path = append_parquet_file(tmp_path / "ticks", PRICE_TICKS, ticks)
    model_path = str(tmp_path / "model")
    training.train_forecast(spark, ticks_path, model_path, SPLIT_DATE)
    evaluation = training.load_fit(spark, model_path)["evaluation"]
    assert evaluation["rmse"] < 0.95 * evaluation["no_change_rmse"]
    training.train_direction(spark, ticks_path, model_path, SPLIT_DATE)
    evaluation = training.load_fit(spark, model_path)["evaluation"]
    assert evaluation["log_loss"] < 0.95 * evaluation["base_rate_log_loss"]


def test_models_without_training_data_predict_no_change(spark, odd_dir):
    predictions_df = learning.price_direction_classifier(
        spark, odd_dir, date(1960, 1, 1)
    )
    assert {row[3] for row in collect_rows(predictions_df)} == {0.5}
    close = {
        (s, day.date()): price
        for s, daily_closes in closes(odd_dir, DAY).items()
        for day, price in daily_closes.items()
    }
    for symbol, day, _, forecast in collect_rows(
        learning.next_day_price_forecast(spark, odd_dir, date(1960, 1, 1))
    ):
        assert forecast == close[symbol, day - timedelta(days=1)]


def best_of_many_restarts(points):
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(300):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in set(assignments)]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


def test_risk_profiles(spark, data_dir):
    rows = collect_rows(learning.asset_behaviour_clusters(spark, data_dir))
    returns_by_symbol = {
        symbol: list(daily_returns.values())
        for symbol, daily_returns in returns(data_dir).items()
        if len(daily_returns) >= 10
    }
    features = [
        (s, median(map(abs, values)), fmean(value > 0 for value in values))
        for s, values in returns_by_symbol.items()
    ]
    assert_same_rows([row[:3] for row in rows], features)

    points, clusters = np.array([row[1:3] for row in rows]), np.array(
        [row[3] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points[:, None] - [points[clusters == k].mean(axis=0) for k in range(4)], axis=2
    )
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    assert (assigned_distances**2).sum() <= 1.1 * best_of_many_restarts(points)


@pytest.mark.parametrize(
    ("points", "groups"),
    [
        ([(0.1, 0.3)] * 7, 1),
        ([(0.1, 0.3), (0.2, 0.3), (0.7, 0.3)] * 3, 3),
        ([(0.1, 0.5), (0.10001, 0.5), (0.10002, 0.5), (0.10004, 0.5), (9.0, 0.5)], 4),
    ],
)
def test_profiles_handle_duplicate_and_near_duplicate_points(spark, points, groups):
    assets_df = spark.createDataFrame(
        points, "typical_move double, up_share double"
    ).cache()
    clusters_df = assets_df.select(fit_profiles(assets_df).nearest()["cluster"])
    assert {cluster for (cluster,) in clusters_df.collect()} == set(range(groups))


def evaluate_garch(log_returns, omega, alpha, beta):
    variance = fmean(log_return * log_return for log_return in log_returns)
    loss = 0.0
    for log_return in log_returns:
        loss += np.log(variance) + log_return * log_return / variance
        variance = omega + alpha * log_return * log_return + beta * variance
    return loss / len(log_returns), np.sqrt(variance)


def test_volatility_forecast(spark, data_dir):
    series = {
        s: [clip(log_return) for log_return in daily_returns.values()]
        for s, daily_returns in returns(data_dir).items()
    }
    rows = collect_rows(learning.volatility_forecast(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (s, len(values))
        for s, values in series.items()
        if len(values) >= 30 and any(values)
    )
    alphas, betas = np.array(
        [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    ).T
    for symbol, _, omega, alpha, beta, loss, next_volatility in rows:
        log_returns = series[symbol]
        assert omega > 0 and alpha >= 0 and beta >= 0 and alpha + beta < 1
        assert (loss, next_volatility) == pytest.approx(
            evaluate_garch(log_returns, omega, alpha, beta), rel=1e-9
        )
        omegas = fmean(log_return * log_return for log_return in log_returns) * (
            1 - alphas - betas
        )
        assert (
            loss <= evaluate_garch(log_returns, omegas, alphas, betas)[0].min() + 1e-9
        )


def test_regimes_recover_simulated_high_volatility_periods(spark):
    rng = random.Random(3)
    volatile_by_day = {
        date(2023, 1, 1) + timedelta(days=n): n % 70 >= 50 for n in range(280) if n % 31
    }

    def simulate_return(is_volatile):
        return rng.gauss(0, 0.05 if is_volatile else 0.02) + (rng.random() < 0.02) * 4.6

    rows = [
        (f"asset {asset}", day, 0.0 if asset < 3 else simulate_return(is_volatile))
        for day, is_volatile in volatile_by_day.items()
        for asset in range(25)
    ]
    result = detect_daily_regimes(
        spark.createDataFrame(rows, "symbol string, day date, log_return double")
    ).collect()
    assert sorted(row.day for row in result) == list(volatile_by_day)
    assert (
        fmean((row.regime == "stormy") == volatile_by_day[row.day] for row in result)
        > 0.97
    )


@pytest.mark.parametrize("moves", [[0.1], [0.0, 0.0, 0.0], [0.1, 0.0, -0.1]])
def test_constant_volatility_is_classified_as_calm(spark, moves):
    rows = [
        ("a", date(2024, 1, 1 + n), log_return) for n, log_return in enumerate(moves)
    ]
    result = detect_daily_regimes(
        spark.createDataFrame(rows, "symbol string, day date, log_return double")
    )
    assert [row.regime for row in result.collect()] == ["calm"] * len(moves)


def test_single_asset_outliers_do_not_form_a_regime(spark):
    rng = random.Random(8)
    volatile_by_day = {
        date(2023, 1, 1) + timedelta(days=n): n % 100 >= 60 for n in range(400)
    }
    scales = [1] * 48 + [1e-4, 100]
    rows = [
        ("a", day, rng.gauss(0, 0.06 if is_volatile else 0.015) * rng.choice(scales))
        for day, is_volatile in volatile_by_day.items()
    ]
    result = detect_daily_regimes(
        spark.createDataFrame(rows, "symbol string, day date, log_return double")
    ).collect()
    assert (
        fmean((row.regime == "stormy") == volatile_by_day[row.day] for row in result)
        > 0.9
    )


def test_lagged_correlations_identify_lagging_assets(spark):
    rng = random.Random(9)
    market_returns = [rng.gauss(0, 0.03) for _ in range(201)]
    rows = [
        (
            f"asset {asset}",
            date(2023, 1, 1) + timedelta(days=day),
            market_returns[day - (asset < 2)] + rng.gauss(0, 0.003),
        )
        for asset in range(9)
        for day in range(1, 201)
    ]
    result = lagged_market_correlations(
        spark.createDataFrame(rows, "symbol string, day date, log_return double")
    ).collect()
    assert {row.symbol for row in result if row.follows_late} == {"asset 0", "asset 1"}


def test_high_volatility_regime_has_larger_absolute_returns(spark, sample_dir):
    rows = learning.market_regimes(spark, sample_dir).collect()
    assert sorted(row.day for row in rows) == sorted(
        {day for daily_returns in returns(sample_dir).values() for day in daily_returns}
    )
    abs_returns_by_regime = group_by_key((row.regime, row.typical_move) for row in rows)
    assert fmean(abs_returns_by_regime["stormy"]) > 1.5 * fmean(
        abs_returns_by_regime["calm"]
    )


def test_anomaly_scores_detect_injected_faults(spark):
    rng = random.Random(4)
    faults = {
        "price": lambda value: value
        * rng.choice([0, -1, 0.01, 0.1, 10, 100, math.nan]),
        "market_cap": lambda value: value * rng.choice([0, 1000]),
        "volume": lambda value: value * rng.choice([0, 1e-4]),
        "variation_1h": lambda value: 85.0,
    }
    messages, injected = [], {}
    for asset in range(12):
        price = 10.0 ** (asset - 6)
        for hour in range(0, 500, 1 + asset * 3):
            price *= math.exp(rng.gauss(0, 0.01 * (asset > 0)))
            fields = {
                "price": price,
                "market_cap": price * 1e9,
                "volume": rng.lognormvariate(15, 0.3),
            }
            fields |= {
                f"variation_{period}": rng.gauss(0, stddev)
                for period, stddev in (("1h", 0.5), ("24h", 3), ("7d", 9))
            }
            if rng.random() < 0.04:
                field = injected[len(messages)] = rng.choice(list(faults))
                fields[field] = faults[field](fields[field])
            fields["capitalisation_boursiere"] = fields.pop("market_cap")
            messages.append(
                (
                    len(messages),
                    timestamp_at(hour * HOUR),
                    payload(f"asset {asset}", timestamp_at(hour * HOUR), **fields),
                )
            )
    # Inject a synthetic truncated payload.
    injected[-1] = "payload"
    messages.append(
        (-1, timestamp_at(0), json.dumps({"symbol": "asset 1"})[:-3].encode())
    )

    rows = score_anomalies(
        decode_quotes(create_df(spark, QUOTE_MESSAGES, messages))
    ).collect()
    assert {row.message_id: row.suspect for row in rows if row.anomalous} == injected


def test_every_message_gets_a_score(spark, data_dir):
    rows = (
        learning.quote_anomaly_scores(spark, data_dir)
        .select("message_id", "score")
        .collect()
    )
    assert sorted(row.message_id for row in rows) == sorted(
        row[0] for row in read_dataset_rows(data_dir, QUOTE_MESSAGES)
    )
    assert all(0 <= row.score < math.inf for row in rows)
