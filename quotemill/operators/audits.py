"""Audits of page-to-topic ingestion: collector coverage, delivery completeness and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    sha2,
    size,
    struct,
    unhex,
    when,
    zeroifnull,
)

from quotemill.functions.time import (
    MICROS_PER_SECOND,
    micros_between,
    millis_between,
    add_seconds,
    utc_day,
    window_index,
    window_start,
)
from quotemill.operators.joins import skew_join
from quotemill.operators.listings import (
    first_quotes,
    filter_watched,
    watched_quotes,
    watched_symbols,
)
from quotemill.operators.messages import (
    ARRIVAL_ORDER,
    timestamped_quotes,
    decode_quotes,
)
from quotemill.operators.ordering import FrameBounds, greatest, with_running_aggregates
from quotemill.sources.scratch import materialize
from quotemill.timeframes import FIXED_TIMEFRAMES, WEEK

# The quantile sketch has a relative rank error of at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 5000
# Maximum poll interval that counts as on time. The collector pauses for ten seconds between fetches.
ON_TIME_SECONDS = 15


def daily_coverage(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count the pages listing each watched symbol, with its last-seen time, for every day that has pages.

    The collected list has one entry per calendar day, regardless of the number of pages.
    """
    page_counts = pages.groupBy(utc_day("fetched_at").alias("day")).agg(
        count("*").alias("pages")
    )
    days = page_counts.agg(collect_list(struct("day", "pages"))).scalar()
    observed = (
        watched_quotes(pages, watchlist)
        .groupBy("symbol", utc_day("fetched_at").alias("day"))
        .agg(
            count("*").alias("pages_found"), F.max("fetched_at").alias("last_found_at")
        )
    )
    expected = (
        watched_symbols(watchlist)
        .withColumn("days", days)
        .select("symbol", inline("days"))
    )
    return expected.join(observed, ["symbol", "day"], "left").fillna(0, ["pages_found"])


def requested_unwatched_assets(
    pages: DataFrame, watchlist: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return assets that appear in both `requests` and `pages` but are not on the watchlist."""
    quotes_by_symbol = first_quotes(pages).groupBy("symbol")
    return (
        quotes_by_symbol.agg(
            count("*").alias("pages_listed"),
            F.max("fetched_at").alias("last_listed_at"),
        )
        .join(requests.groupBy("symbol").agg(count("*").alias("requests")), "symbol")
        .join(watched_symbols(watchlist), "symbol", "left_anti")
    )


def poll_intervals(pages: DataFrame) -> DataFrame:
    """Compute poll counts and interval statistics per URL and day. Duplicate pages are counted once."""
    fetches = pages.select("url", "fetched_at", "page_id")
    interval_seconds = micros_between("previous", "fetched_at") / MICROS_PER_SECOND
    return (
        with_running_aggregates(
            fetches,
            ["url"],
            ["fetched_at", "page_id"],
            previous=greatest(col("fetched_at"), FrameBounds.BEFORE),
        )
        .filter(~col("fetched_at").eqNullSafe(col("previous")))
        .groupBy("url", utc_day("fetched_at").alias("day"))
        .agg(
            count("*").alias("polls"),
            count_if(interval_seconds <= ON_TIME_SECONDS).alias("on_time"),
            avg(interval_seconds).alias("mean_pause_seconds"),
            F.max(interval_seconds).alias("longest_pause_seconds"),
        )
    )


def reconcile_deliveries(
    pages: DataFrame, watchlist: DataFrame, messages: DataFrame
) -> DataFrame:
    """Reconcile watched page quotes against the topic, marking each `delivered`, `differs` (in price) or `missing`."""
    join_keys = ["symbol", "ts"]
    price_counts = materialize(
        filter_watched(
            timestamped_quotes(messages).groupBy(*join_keys, "price").count(), watchlist
        )
    )
    message_counts = price_counts.groupBy(*join_keys).agg(
        F.sum("count").alias("messages")
    )
    page_quotes = watched_quotes(pages, watchlist).withColumn(
        "ts", window_start("fetched_at", 1)
    )
    joined = skew_join(
        skew_join(page_quotes, message_counts, join_keys, "left"),
        price_counts,
        [*join_keys, "price"],
        "left",
    )
    status = when(col("messages").isNull(), "missing").when(
        col("count").isNull(), "differs"
    )
    return joined.select(
        "page_id",
        "symbol",
        col("price").alias("page_price"),
        zeroifnull("messages").alias("messages"),
        status.otherwise("delivered").alias("status"),
    )


def late_quotes(messages: DataFrame) -> DataFrame:
    """Count late quotes and affected bars per timeframe and symbol, assuming every message updates the watermark.

    Late quotes are counted in one column per timeframe, grouped by the shortest window. Distinct
    windows are then counted per week, which bounds the set collected for each symbol.
    """
    arrivals = materialize(timestamped_quotes(messages, ["symbol", "ts"]))
    quotes = with_running_aggregates(
        arrivals, [], ARRIVAL_ORDER, newest=greatest(col("ts"), FrameBounds.BEFORE)
    )
    late_conditions = {
        t.name: add_seconds(window_start("ts", t.seconds), 2 * t.seconds)
        <= col("newest")
        for t in FIXED_TIMEFRAMES
    }
    window_counts = quotes.groupBy(
        "symbol", window_start("ts", FIXED_TIMEFRAMES[0].seconds).alias("slot")
    ).agg(
        count("*").alias("quotes"),
        *[count_if(is_late).alias(name) for name, is_late in late_conditions.items()],
    )
    weekly_metrics = [
        struct(
            lit(t.name).alias("timeframe"),
            F.sum("quotes").alias("quotes"),
            F.sum(t.name).alias("late_quotes"),
            size(
                collect_set(when(col(t.name) > 0, window_index("slot", t.seconds)))
            ).alias("bars_affected"),
        )
        for t in FIXED_TIMEFRAMES
    ]
    return (
        window_counts.groupBy("symbol", window_index("slot", WEEK))
        .agg(array(*weekly_metrics).alias("figures"))
        .select("symbol", inline_outer("figures"))
        .groupBy("timeframe", "symbol")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("quotes", "late_quotes", "bars_affected")
            ]
        )
    )


def delivery_lags(messages: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of the lag from event time to arrival, per arrival day."""
    lag_ms = millis_between("ts", "received_at")
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        timestamped_quotes(messages, ["ts"])
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            F.max(lag_ms).alias("max_ms"),
            percentile_approx(lag_ms, list(percentiles.values()), LAG_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "day",
            "messages",
            "max_ms",
            *[col("quantiles")[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def daily_retry_stats(messages: DataFrame) -> DataFrame:
    """Compute retry counts and the longest retry delay for timestamped payloads, per day of first arrival."""
    copies = col("copies")
    return (
        decode_quotes(messages, ["ts"])
        .filter(col("ts").isNotNull())
        .groupBy(unhex(sha2("payload", 256)))
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
        .groupBy(utc_day("first").alias("day"))
        .agg(
            count("*").alias("payloads"),
            count_if(copies > 1).alias("retried"),
            F.sum(copies - 1).alias("extra_copies"),
            F.max(millis_between("first", "last")).alias("longest_retry_ms"),
        )
    )
