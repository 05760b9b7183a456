"""Anomaly scoring to detect scraping errors in quotes.

Baselines are estimated from the topic itself, per symbol and week, using medians and quartiles because they are
robust to outliers. Each quote is then scored against its baseline across six features.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    trim,
    when,
)

from quotemill.functions.numbers import is_finite, is_positive
from quotemill.functions.time import window_index
from quotemill.operators.joins import skew_join
from quotemill.sources.scratch import materialize
from quotemill.timeframes import WEEK

# Robust z-score assigned to a missing or invalid value. Also the cap on any single feature's score.
INVALID_VALUE_SCORE = 50.0
# Quotes that score above this are flagged.
ANOMALY_THRESHOLD = 10.0
# Weeks with fewer quotes fall back to the symbol's full history. Also the weight, in quotes, given to the
# median spread across all symbols when it is blended with each symbol's own.
MIN_QUOTES = 8

_PERCENTILE_ACCURACY = 200
_NORMAL_IQR = 1.349


class Feature(NamedTuple):
    """A scored feature and its minimum spread, which keeps a constant series from inflating z-scores."""

    name: str
    least_spread: float


FEATURES = (
    Feature("price", 0.03),
    Feature("market_cap", 0.03),
    Feature("volume", 0.1),
    Feature("variation_1h", 0.2),
    Feature("variation_24h", 1.0),
    Feature("variation_7d", 2.0),
)


def _extract_features(quotes: DataFrame) -> DataFrame:
    """Log-transform amounts and leave percentages unchanged. Invalid values become null."""

    def to_feature(name: str) -> Column:
        is_percentage = name.startswith("variation")
        return (
            when(is_finite(name), col(name))
            if is_percentage
            else when(is_positive(name), log(name))
        )

    week = window_index(coalesce("ts", "received_at"), WEEK).alias("week")
    return quotes.select(
        "message_id",
        "symbol",
        "ts",
        "is_object",
        week,
        *[to_feature(n).alias(n) for n, _ in FEATURES],
    )


def compute_baselines(features: DataFrame) -> DataFrame:
    """Compute `<feature>_centre` and `<feature>_spread` for each symbol and week."""
    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY).alias(name)
        for name, _ in FEATURES
    ]
    summary = struct(count("*").alias("quotes"), *quartiles).alias("own")
    grouped = features.withColumn("week", explode(array("week", lit(None)))).groupBy(
        "symbol", "week"
    )
    summaries = materialize(grouped.agg(summary))

    def robust_std(name: str) -> Column:
        return (col("own")[name][2] - col("own")[name][0]) / _NORMAL_IQR

    n_quotes = col("own.quotes")
    weekly_stats = summaries.filter(col("week").isNotNull())
    overall_stats = summaries.filter(col("week").isNull()).select(
        "symbol", col("own").alias("overall")
    )
    median_spreads = struct(
        *[
            percentile_approx(robust_std(name), 0.5, _PERCENTILE_ACCURACY).alias(name)
            for name, _ in FEATURES
        ]
    )
    baseline_stats = skew_join(weekly_stats, overall_stats, ["symbol"]).withColumns(
        {
            "own": when(n_quotes >= MIN_QUOTES, col("own")).otherwise(col("overall")),
            "typical": weekly_stats.filter(n_quotes >= MIN_QUOTES)
            .agg(median_spreads)
            .scalar(),
        }
    )
    baseline_cols = []
    for name, min_spread in FEATURES:
        pooled_spread = coalesce(col("typical")[name], robust_std(name))
        blended_spread = (n_quotes * robust_std(name) + MIN_QUOTES * pooled_spread) / (
            n_quotes + MIN_QUOTES
        )
        baseline_cols.append(col("own")[name][1].alias(f"{name}_centre"))
        baseline_cols.append(
            greatest(blended_spread, lit(min_spread)).alias(f"{name}_spread")
        )
    return baseline_stats.select("symbol", "week", *baseline_cols)


def score_anomalies(quotes: DataFrame) -> DataFrame:
    """Score each decoded message by the L2 norm of its robust z-scores against its symbol's weekly baseline.

    For `anomalous` rows, `suspect` names the highest-scoring field, or `payload` if no field can be parsed.
    """
    features = materialize(_extract_features(quotes))
    z_scores = {
        "payload": when(col("is_object"), 0.0),
        "symbol": when(trim("symbol") != "", 0.0),
        "ts": when(col("ts").isNotNull(), 0.0),
        **{
            n: F.abs(col(n) - col(f"{n}_centre")) / col(f"{n}_spread")
            for n, _ in FEATURES
        },
    }
    scored = skew_join(
        features, materialize(compute_baselines(features)), ["symbol", "week"]
    ).select(
        "message_id",
        "symbol",
        "ts",
        array(*[least(z, lit(INVALID_VALUE_SCORE)) for z in z_scores.values()]).alias(
            "away"
        ),
    )
    max_score_pos = array_position("away", array_max("away")).cast("int")
    score = sqrt(sum(col("away")[i] * col("away")[i] for i in range(len(z_scores))))
    return (
        scored.withColumn("score", score)
        .withColumn("anomalous", col("score") > ANOMALY_THRESHOLD)
        .withColumn(
            "suspect",
            when(col("anomalous"), element_at(lit(list(z_scores)), max_score_pos)),
        )
        .drop("away")
    )
