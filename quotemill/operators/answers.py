"""Batch point-in-time responses to a log of price history requests.

Requests are skewed toward a few popular assets, so they are never joined to all bars or ticks of an asset.
The work per request is bounded by the size of its response.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    explode,
    lit,
    months_between,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from quotemill.functions.time import (
    in_timeframes,
    add_seconds,
    utc_month,
    format_utc_timestamp,
    window_index,
    window_seconds,
    window_start,
)
from quotemill.operators.history import bars_in_lookback, period_label
from quotemill.operators.joins import skew_join
from quotemill.operators.ordering import (
    FrameBounds,
    as_of_aggregate,
    time_bounds,
    total,
)
from quotemill.operators.prices import (
    TOTAL_COLUMNS,
    mean_price,
    ticks_with_symbol_and_time,
    prices_between,
    tick_totals,
)
from quotemill.sources.scratch import materialize
from quotemill.timeframes import (
    CALENDAR_TIMEFRAMES,
    DAY,
    FIXED_TIMEFRAMES,
    HISTORY_LENGTH,
)

_WINDOWS_PER_BLOCK = 1 + max(
    timeframe.look_back_windows for timeframe in FIXED_TIMEFRAMES
)


def answer_requests(
    requests: DataFrame, bars: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the price history for each validated request as `request_id`, `position`, `label` and `price`."""
    time_range = time_bounds(requests, "requested_at")
    from_bars = _answers_from_bars(
        requests.filter(in_timeframes(FIXED_TIMEFRAMES)),
        bars_in_lookback(bars, *time_range),
    )
    from_prices = _answers_from_prices(
        requests.filter(in_timeframes(CALENDAR_TIMEFRAMES)),
        _aggregate_look_back_totals(prices, *time_range),
    )
    return from_bars.unionByName(from_prices)


def _answers_from_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Answer requests from bars, collecting adjacent pairs of window blocks so one row covers a full lookback."""

    def block_index(time_col: str) -> Column:
        return window_index(time_col, window_seconds() * _WINDOWS_PER_BLOCK)

    bars_by_block = (
        bars.withColumn(
            "block",
            explode(
                array(block_index("window_start"), block_index("window_start") + 1)
            ),
        )
        .groupBy("timeframe", "symbol", "block")
        .agg(
            sort_array(
                collect_list(struct("window_start", "avg_price")), asc=False
            ).alias("bars")
        )
    )
    lookback_bars = F.filter(
        "bars",
        lambda bar: bar["window_start"].between(
            col("lower_bound"), col("requested_at")
        ),
    )
    return (
        skew_join(
            requests.withColumn("block", block_index("requested_at")),
            bars_by_block,
            ["timeframe", "symbol", "block"],
        )
        .select(
            "request_id",
            posexplode(F.slice(lookback_bars, 1, HISTORY_LENGTH)).alias("place", "bar"),
        )
        .select(
            "request_id",
            (col("place") + 1).alias("position"),
            format_utc_timestamp("bar.window_start").alias("label"),
            col("bar.avg_price").alias("price"),
        )
    )


def _aggregate_look_back_totals(
    prices: DataFrame, first_request_ts: Column, last_request_ts: Column
) -> DataFrame:
    """Pre-aggregate the prices in the lookback of any request in the given inclusive time range.

    Days without a lookback boundary are either fully included or excluded, so they are reduced to one row per symbol.
    """
    first_day = window_start(first_request_ts, DAY)
    last_day = window_start(last_request_ts, DAY)
    lookbacks = [0, *(timeframe.look_back for timeframe in CALENDAR_TIMEFRAMES)]
    day = window_start("ts", DAY)
    is_boundary_day = reduce(
        or_,
        [
            add_seconds(day, seconds).between(first_day, last_day)
            for seconds in lookbacks
        ],
    )
    return (
        ticks_with_symbol_and_time(
            prices_between(
                prices,
                add_seconds(first_day, -max(lookbacks)),
                add_seconds(last_day, DAY),
            )
        )
        .groupBy("symbol", when(is_boundary_day, col("ts")).otherwise(day).alias("ts"))
        .agg(*tick_totals())
    )


def _answers_from_prices(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate each lookback by month, using a suffix sum for the first month and prefix sums for later months.

    Both are running sums. Avoiding subtraction prevents a NaN or an outlier outside the lookback from
    affecting the result.
    """
    totals = materialize(totals).withColumn("month", utc_month("ts"))
    first_month = utc_month("lower_bound")
    is_first_month = col("months_on") == 0
    max_month_offset = months_between(utc_month("requested_at"), first_month).cast(
        "int"
    )
    request_months = requests.withColumn(
        "months_on", explode(sequence(lit(0), max_month_offset))
    ).select(
        "request_id",
        "symbol",
        "timeframe",
        "months_on",
        add_months(first_month, "months_on").alias("month"),
        when(is_first_month, unix_micros("lower_bound") - 1)
        .otherwise(unix_micros("requested_at"))
        .alias("edge"),
    )
    frames = {"head": FrameBounds.THROUGH, "tail": FrameBounds.AFTER}
    running_sums = {
        f"{prefix}_{name}": total(col(name), bounds)
        for prefix, bounds in frames.items()
        for name in TOTAL_COLUMNS
    }
    lookback_totals = {
        name: when(is_first_month, col(f"tail_{name}")).otherwise(col(f"head_{name}"))
        for name in TOTAL_COLUMNS
    }
    return (
        as_of_aggregate(
            request_months,
            col("edge"),
            totals,
            unix_micros("ts"),
            ["month", "symbol"],
            **running_sums,
        )
        .withColumns({"label": period_label(col("month")), **lookback_totals})
        .filter(col("ticks") > 0)
        .repartition("request_id")
        .groupBy("request_id", "label")
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("request_id").orderBy("label")),
        )
        .select("request_id", "position", "label", mean_price().alias("price"))
    )
