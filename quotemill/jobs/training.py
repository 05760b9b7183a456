"""Jobs that train a model on daily returns, save it and generate predictions."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from quotemill.models import profiles, returns
from quotemill.operators.closes import daily_closes, daily_returns
from quotemill.sources.datasets import PRICE_TICKS
from quotemill.sources.files import Location
from quotemill.sources.scratch import materialize

log = logging.getLogger(__name__)


def _list_saved_fits(model_dir: Location) -> list[str]:
    return [
        name
        for name in model_dir.names()
        if name.startswith("fit-") and name.endswith(".json")
    ]


def _save_fit(
    spark: SparkSession, model: str, parameters: dict, metrics: dict | None = None
) -> None:
    """Save a new version in the model directory. Earlier versions are retained for rollback."""
    model_dir = Location(spark, model)
    version = 1 + max(
        (
            int(name[len("fit-") : -len(".json")])
            for name in _list_saved_fits(model_dir)
        ),
        default=0,
    )
    (model_dir / f"fit-{version:06d}.json").create_text(
        json.dumps({"parameters": parameters, "evaluation": metrics})
    )
    log.info("Saved %s; on held-out days: %s", parameters, metrics)


def load_fit(spark: SparkSession, model: str) -> dict:
    """Load the `parameters` and test-set `evaluation` of the latest model version."""
    model_dir = Location(spark, model)
    filenames = _list_saved_fits(model_dir)
    if not filenames:
        raise FileNotFoundError(f"No model at {model}")
    return json.loads((model_dir / filenames[-1]).read_text())


def _load_daily_returns(spark: SparkSession, ticks: str) -> DataFrame:
    return daily_returns(daily_closes(PRICE_TICKS.read(spark, ticks)))


def _train_test_split(
    spark: SparkSession, ticks: str, test_from: date
) -> tuple[DataFrame, DataFrame]:
    examples = returns.build_examples(_load_daily_returns(spark, ticks))
    return examples.filter(col("day") < lit(test_from)), examples.filter(
        col("day") >= lit(test_from)
    )


def train_forecast(
    spark: SparkSession, ticks: str, model: str, test_from: date
) -> DataFrame:
    """Train the next-close regression model on the days before `test_from`, and forecast the remaining days."""
    train, test = _train_test_split(spark, ticks, test_from)
    fitted = returns.fit_return_regression(train)
    _save_fit(
        spark, model, asdict(fitted), returns.evaluate_return_regression(test, fitted)
    )
    forecast = col("previous_close") * exp(fitted.score())
    return test.select("symbol", "day", "close", forecast.alias("forecast"))


def train_direction(
    spark: SparkSession, ticks: str, model: str, test_from: date
) -> DataFrame:
    """Train a classifier on the days before `test_from`, and predict the probability of a higher close for the rest."""
    train, test = _train_test_split(spark, ticks, test_from)
    baseline = returns.fit_base_rate(train)
    fitted = (
        returns.fit_direction(train, baseline) if baseline else returns.LinearModel()
    )
    _save_fit(
        spark,
        model,
        asdict(fitted),
        returns.evaluate_direction(test, fitted, baseline or fitted),
    )
    probability = returns.sigmoid(fitted.score())
    return test.select(
        "symbol",
        "day",
        returns.is_positive_return().alias("went_up"),
        probability.alias("probability"),
    )


def train_profiles(
    spark: SparkSession, ticks: str, model: str, groups: int = 4
) -> DataFrame:
    """Cluster assets into risk profiles based on their daily returns; cluster 0 is the least volatile."""
    features = materialize(
        profiles.compute_asset_features(_load_daily_returns(spark, ticks))
    )
    fitted = profiles.fit_profiles(features, groups)
    _save_fit(spark, model, asdict(fitted))
    return features.withColumn("cluster", fitted.nearest()["cluster"])
