"""Cross-asset metrics: rankings, a market index, top movers, cross rates and betas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    covar_pop,
    date_add,
    inline,
    lit,
    max_by,
    product,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from quotemill.functions.numbers import clip, is_positive
from quotemill.functions.time import add_seconds, time_sort_key, utc_day
from quotemill.operators.closes import RETURN_LIMIT, previous_day_value
from quotemill.operators.joins import skew_join
from quotemill.operators.medians import exact_medians
from quotemill.operators.ordering import (
    FrameBounds,
    as_of_aggregate,
    greatest,
    with_running_aggregates,
    time_bounds,
    total,
)
from quotemill.operators.prices import TICK_ORDER, valid_ticks, matches_asset
from quotemill.sources.scratch import materialize
from quotemill.timeframes import DAY, HOUR, WEEK

# Lookback, in seconds, for each percentage change that a quote reports.
VARIATION_HORIZONS = {"1h": HOUR, "24h": DAY, "7d": WEEK}
VARIATION_FIELDS = tuple(f"variation_{horizon}" for horizon in VARIATION_HORIZONS)


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return each symbol's last `price` and `market_cap` per day, from valid quotes with a positive market cap."""
    return (
        quotes.filter(is_positive("market_cap"))
        .groupBy(utc_day("ts").alias("day"), "symbol")
        .agg(
            *[
                max_by(col_name, time_sort_key("message_id")).alias(col_name)
                for col_name in ("price", "market_cap")
            ]
        )
    )


def cap_ranking(closes: DataFrame) -> DataFrame:
    """Compute each closing quote's daily market cap rank, share of total market cap, and previous-day rank.

    Ranks come from counts of larger caps, which can be summed across slices, so no task sorts a whole day.
    """
    closes = materialize(closes)
    cap = col("market_cap")
    aggregates = {
        "greater": total(lit(1), FrameBounds.AFTER),
        "cap_above": total(cap, FrameBounds.AFTER),
        "cap_up_to": total(cap),
    }
    with_totals = as_of_aggregate(closes, cap, closes, cap, ["day"], **aggregates)
    return with_totals.select(
        "day",
        "symbol",
        "price",
        "market_cap",
        (coalesce("greater", lit(0)) + 1).cast("int").alias("cap_rank"),
        (cap / (coalesce("cap_above", lit(0)) + col("cap_up_to"))).alias("dominance"),
    ).withColumn("previous_rank", previous_day_value("cap_rank"))


def cap_index(closes: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked daily index of symbols quoted on consecutive days, weighted by previous-day market cap."""
    growth = F.sum(col("weight") * (col("price") / col("previous_price"))) / F.sum(
        "weight"
    )
    daily_growth = (
        closes.withColumns(
            {
                "previous_price": previous_day_value("price"),
                "weight": previous_day_value("market_cap"),
            }
        )
        .groupBy("day")
        .agg(
            F.count("weight").alias("constituents"),
            coalesce(growth, lit(1.0)).alias("growth"),
        )
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_growth.withColumn(
        "index_level", base_level * product("growth").over(cumulative_window)
    )


def top_movers(returns: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top `count` gainers and losers. Each task applies the limit locally before the shuffle."""
    ratio = col("ratio")
    rank_window = Window.partitionBy("day", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return (
        returns.filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select("day", "side", "position", "symbol", "close", "ratio")
    )


def _varies(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def betas(returns: DataFrame, benchmark: str, min_days: int = 10) -> DataFrame:
    """Regress each symbol's daily returns on the same-day returns of `benchmark` using least squares."""
    returns = materialize(returns.select("symbol", "day", "log_return"))
    # The benchmark has one return per calendar day, which bounds the broadcast size.
    benchmark_returns = broadcast(
        returns.filter(matches_asset(benchmark)).select(
            "day", col("log_return").alias("leading")
        )
    )
    variance = var_pop("leading")
    covariance = covar_pop("log_return", "leading")
    beta = try_divide(covariance, variance)
    return (
        skew_join(returns.filter(~matches_asset(benchmark)), benchmark_returns, ["day"])
        .groupBy("symbol")
        .agg(
            F.count("*").cast("int").alias("days"),
            (avg("log_return") - beta * avg("leading")).alias("alpha"),
            beta.alias("beta"),
            when(
                _varies("log_return"),
                try_divide(beta * covariance, var_pop("log_return")),
            ).alias("r_squared"),
            _varies("leading").alias("leader_varies"),
        )
        .filter((col("days") >= min_days) & col("leader_varies"))
        .drop("leader_varies")
    )


def lagged_market_correlations(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Correlate each symbol's returns with the same-day and previous-day median market return.

    `follows_late` is true if the lagged correlation is more than three standard errors above 0.
    """
    clipped_returns = materialize(
        returns.select(
            "symbol", "day", clip(col("log_return"), RETURN_LIMIT).alias("move")
        )
    )
    # The market has one row per calendar day, which bounds the size of both broadcasts.
    market_returns = broadcast(
        materialize(exact_medians(clipped_returns, ["day"], "move"))
    )

    def correlate_with(col_name: str) -> Column:
        return try_divide(
            covar_pop("move", col_name), stddev_pop("move") * stddev_pop(col_name)
        )

    return (
        clipped_returns.join(market_returns.toDF("day", "today"), "day")
        .join(
            market_returns.select(date_add("day", 1), "median").toDF("day", "eve"),
            "day",
        )
        .groupBy("symbol")
        .agg(
            F.count("*").cast("int").alias("days"),
            correlate_with("today").alias("same_day"),
            correlate_with("eve").alias("day_after"),
            (_varies("move") & _varies("today") & _varies("eve")).alias("all_vary"),
        )
        .filter((col("days") >= min_days) & col("all_vary"))
        .drop("all_vary")
        .withColumn("follows_late", col("day_after") > 3 / sqrt("days"))
    )


def rates_in(ticks: DataFrame, base: str, max_age_seconds: int = HOUR) -> DataFrame:
    """Price other assets' valid ticks in units of `base`, using its latest tick if at most `max_age_seconds` old."""
    valid = valid_ticks(ticks).withColumn("is_other", ~matches_asset(base))
    latest_base_tick = greatest(when(~col("is_other"), struct(*TICK_ORDER, "price")))
    with_base = with_running_aggregates(
        valid, [], ["ts", "is_other", "tick_id"], base=latest_base_tick
    ).filter("is_other")
    is_fresh = col("base.ts") >= add_seconds("ts", -max_age_seconds)
    return with_base.select(
        "tick_id",
        "symbol",
        "ts",
        when(is_fresh, col("base.ts")).alias("base_ts"),
        when(is_fresh, col("price") / col("base.price")).alias("rate"),
    )


def reconcile_variations(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Pair each reported percentage change with one recomputed from the symbol's last tick as of the horizon start.

    Among ticks older than every horizon, only the latest per symbol can match, so the rest are
    dropped before the shuffle.
    """
    quotes = materialize(
        quotes.select("message_id", "symbol", "ts", "price", *VARIATION_FIELDS)
    )
    horizons = [
        struct(
            lit(name).alias("horizon"),
            col(field).alias("reported"),
            add_seconds("ts", -seconds).alias("since"),
        )
        for (name, seconds), field in zip(VARIATION_HORIZONS.items(), VARIATION_FIELDS)
    ]
    probes = quotes.select("message_id", "symbol", "price", inline(array(*horizons)))
    cutoff = add_seconds(
        time_bounds(quotes, "ts")[0], -max(VARIATION_HORIZONS.values())
    )
    valid = valid_ticks(ticks)
    is_before_cutoff = col("ts") < cutoff
    last_price = max_by("price", time_sort_key("tick_id")).alias("price")
    last_before_cutoff = materialize(
        valid.filter(is_before_cutoff)
        .groupBy("symbol")
        .agg(F.max("ts").alias("ts"), last_price)
    )
    candidate_ticks = valid.filter(~is_before_cutoff).unionByName(
        last_before_cutoff, allowMissingColumns=True
    )
    latest_tick = greatest(struct(*TICK_ORDER, "price"))
    with_base = as_of_aggregate(
        probes, col("since"), candidate_ticks, col("ts"), ["symbol"], base=latest_tick
    )
    return with_base.select(
        "message_id",
        "horizon",
        "reported",
        col("base.ts").alias("base_ts"),
        col("base.price").alias("base_price"),
        (100 * (col("price") / col("base.price") - 1)).alias("recomputed"),
    )
