"""Tests for batch job side outputs and idempotency."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from quotemill.functions.time import week_start
from quotemill.jobs import bars, prices, service, upkeep
from quotemill.jobs.topic import screen_topic
from quotemill.plans import service as service_queries
from quotemill.plans import stores
from quotemill.plans.catalog import sql_definition
from quotemill.sources.datasets import (
    BAR_LOG,
    HISTORY_REQUESTS,
    PRICE_TICKS,
    QUOTE_MESSAGES,
)
from quotemill.sources.store import BarStore
from quotemill.sources.tables import Table
from quotemill.timeframes import COARSE_TIMEFRAMES, DAY, TIMEFRAMES
from tests.brute_force import good_ticks
from tests.odd_data import NOW
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_parquet_file,
    create_df,
    group_by_key,
    payload,
    collect_rows,
    run_sql,
    read_dataset_rows,
)


@pytest.fixture
def place(tmp_path):
    return lambda name: str(tmp_path / name)


def test_second_backfill_overwrites_bars(spark, odd_dir, place):
    bars.backfill(spark, PRICE_TICKS.path(odd_dir), place("store"))
    bars.backfill(
        spark,
        append_parquet_file(
            place("ticks"), PRICE_TICKS, [(1, "A", timestamp_at(0), 2.0)]
        ),
        place("store"),
    )
    assert [
        row[1:3] for row in collect_rows(BarStore(spark, place("store")).read())
    ] == [("a", timestamp_at(0))] * 8


def test_only_superseded_folders_are_listed_as_unused(spark, place):
    ticks_path = append_parquet_file(
        place("ticks"), PRICE_TICKS, [(1, "a", timestamp_at(0), 2.0)]
    )
    previous_files, current_files = (
        bars.backfill(spark, ticks_path, place("store")).inputFiles() for _ in range(2)
    )
    (unused_folder,) = upkeep.unused_folders(spark, place("store"))
    assert all(unused_folder in file for file in previous_files)
    assert sorted(upkeep.read_table(spark, place("store")).inputFiles()) == sorted(
        current_files
    )


def test_compaction_and_upsert_are_idempotent(spark, odd_dir, place):
    compacted = [
        collect_rows(bars.compact_log(spark, BAR_LOG.path(odd_dir), place("store")))
        for _ in range(2)
    ]
    assert_same_rows(*compacted)
    first, second = (
        collect_rows(
            bars.upsert_topic(spark, QUOTE_MESSAGES.path(odd_dir), place("store"))
        )
        for _ in range(2)
    )
    assert_same_rows(
        second, [(*row[:-1], row[-1].replace("inserted", "updated")) for row in first]
    )


def test_refresh_resumes_after_failure_between_table_writes(
    spark, odd_dir, place, monkeypatch
):
    def failing_add_folder(table, name, schema, batch):
        if table.location.path.endswith("1w") and week_start(batch.number) == datetime(
            2024, 3, 28
        ):
            raise OSError("disk full")
        original_add_folder(table, name, schema, batch)

    original_add_folder = Table.add_folder
    args = (spark, QUOTE_MESSAGES.path(odd_dir), place("store"))
    assert bars.refresh(*args, until=datetime(2024, 3, 27))[-1] == "week-of-2024-03-14"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "add_folder", failing_add_folder)
        bars.refresh(*args)
    assert bars.refresh(*args)[0] == "week-of-2024-03-28"
    assert bars.refresh(*args) == []
    expected = run_sql(odd_dir, sql_definition(stores.refresh_bars_incrementally))
    assert_same_rows(
        BarStore(spark, place("store"), COARSE_TIMEFRAMES)
        .read()
        .select(expected.column_names),
        expected,
    )


def test_refresh_rejects_bars_without_totals(spark, odd_dir, place):
    bars.compact_log(spark, BAR_LOG.path(odd_dir), place("store"))
    with pytest.raises(ValueError, match="no totals"):
        bars.refresh(spark, QUOTE_MESSAGES.path(odd_dir), place("store"))


def test_merge_preserves_existing_ticks_and_is_idempotent(spark, odd_dir, place):
    topic_path = QUOTE_MESSAGES.path(odd_dir)
    existing = read_dataset_rows(odd_dir, PRICE_TICKS)
    inserted = collect_rows(
        prices.merge_topic(
            spark, PRICE_TICKS.path(odd_dir), topic_path, place("merged")
        )
    )
    assert (
        prices.merge_topic(
            spark, place("merged"), topic_path, place("merged")
        ).collect()
        == []
    )
    merged = sorted(collect_rows(PRICE_TICKS.read(spark, place("merged"))))
    assert len({tick[0] for tick in merged}) == len(merged)
    assert_same_rows(merged[: len(existing)], existing)
    assert_same_rows(
        [tick[1:] for tick in merged[len(existing) :]], [row[1:] for row in inserted]
    )


def test_merge_assigns_unique_id_when_max_bigint_is_in_use(spark, place):
    ticks_path = append_parquet_file(
        place("ticks"), PRICE_TICKS, [(2**63 - 1, "a", timestamp_at(0), 1.0)]
    )
    topic_path = append_parquet_file(
        place("topic"),
        QUOTE_MESSAGES,
        [(1, timestamp_at(9), payload("a", timestamp_at(9), 2))],
    )
    prices.merge_topic(spark, ticks_path, topic_path, place("merged"))
    assert (
        len(
            {tick[0] for tick in collect_rows(PRICE_TICKS.read(spark, place("merged")))}
            - {None}
        )
        == 2
    )


def test_dedupe_quarantines_invalid_ticks_unchanged(spark, odd_dir, place):
    prices.dedupe(
        spark, PRICE_TICKS.path(odd_dir), place("cleaned"), place("quarantine")
    )
    valid_ids = {tick[0] for tick in good_ticks(odd_dir)}
    invalid_ticks = [
        tick
        for tick in read_dataset_rows(odd_dir, PRICE_TICKS)
        if tick[0] not in valid_ids
    ]
    assert_same_rows(PRICE_TICKS.read(spark, place("quarantine")), invalid_ticks)


def test_expiry_accounts_for_every_tick_and_is_idempotent(spark, odd_dir, place):
    runs = [(PRICE_TICKS.path(odd_dir), "retained")] * 2 + [
        (place("retained"), "again")
    ]
    first, *reruns = [
        collect_rows(
            prices.expire(spark, ticks_path, place("archive"), place(output_name), NOW)
        )
        for ticks_path, output_name in runs
    ]
    for archive in reruns:
        assert_same_rows(archive, first)
    retained_count = PRICE_TICKS.read(spark, place("again")).count()
    assert sum(day[2] for day in first) + retained_count == len(
        read_dataset_rows(odd_dir, PRICE_TICKS)
    )


def test_late_arriving_tick_is_merged_into_archived_day(spark, place):
    now = timestamp_at(0) + timedelta(days=400)
    ticks_path = append_parquet_file(
        place("ticks"), PRICE_TICKS, [(1, "a", timestamp_at(0), 1.0)]
    )
    prices.expire(spark, ticks_path, place("archive"), place("raw"), now)
    Table(spark, place("raw")).add(
        create_df(spark, PRICE_TICKS, [(2, "a", timestamp_at(9), 3.0)])
    )
    archive = prices.expire(spark, place("raw"), place("archive"), place("raw"), now)
    assert_same_rows(archive, [("a", timestamp_at(0).date(), 2, 2, 2.0)])


def test_expiry_does_not_double_count_after_input_append(spark, place):
    ticks_table = Table(spark, place("ticks"))
    for tick in (
        (1, "a", timestamp_at(0), 1.0),
        (2, "a", timestamp_at(400 * DAY), 5.0),
        (3, "a", timestamp_at(9), 3.0),
    ):
        ticks_table.add(create_df(spark, PRICE_TICKS, [tick]))
        archive = prices.expire(
            spark,
            place("ticks"),
            place("archive"),
            place("retained"),
            timestamp_at(400 * DAY),
        )
    assert_same_rows(archive, [("a", timestamp_at(0).date(), 2, 2, 2.0)])
    assert PRICE_TICKS.read(spark, place("retained")).count() == 1


def test_expiry_does_not_double_count_after_failure_between_writes(
    spark, place, monkeypatch
):
    def failing_replace(table, df, lineage=None):
        if lineage:
            raise OSError("disk full")
        return original_replace(table, df)

    original_replace = Table.replace
    args = (
        spark,
        place("raw"),
        place("archive"),
        place("raw"),
        timestamp_at(400 * DAY),
    )
    Table(spark, place("raw")).add(
        create_df(spark, PRICE_TICKS, [(1, "a", timestamp_at(0), 1.0)])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "replace", failing_replace)
        prices.expire(*args)
    topic_path = append_parquet_file(
        place("topic"),
        QUOTE_MESSAGES,
        [(1, timestamp_at(0), payload("a", timestamp_at(400 * DAY), 2))],
    )
    prices.merge_topic(spark, place("raw"), topic_path, place("raw"))
    assert_same_rows(prices.expire(*args), [("a", timestamp_at(0).date(), 1, 1, 1.0)])
    assert PRICE_TICKS.read(spark, place("raw")).count() == 1


def test_every_message_is_accepted_or_quarantined_unchanged(spark, odd_dir, place):
    counts = screen_topic(
        spark, QUOTE_MESSAGES.path(odd_dir), place("accepted"), place("quarantine")
    )
    accepted_ids = {
        row[0] for row in collect_rows(Table(spark, place("accepted")).read())
    }
    rejected = collect_rows(Table(spark, place("quarantine")).read())
    expected_rejected = [
        message
        for message in read_dataset_rows(odd_dir, QUOTE_MESSAGES)
        if message[0] not in accepted_ids
    ]
    assert_same_rows([row[:3] for row in rejected], expected_rejected)
    assert counts == Counter(row[3] for row in rejected) and len(counts) == 5


def test_invalid_requests_are_quarantined_with_error(spark, odd_dir, place):
    service.serve(
        spark,
        *[d.path(odd_dir) for d in (HISTORY_REQUESTS, BAR_LOG, PRICE_TICKS)],
        place("refused")
    )
    invalid_ids = {
        row[0]
        for row in read_dataset_rows(odd_dir, HISTORY_REQUESTS)
        if row[3] not in (None, *TIMEFRAMES)
    }
    rejected_df = Table(spark, place("refused")).read().select("request_id", "error")
    assert_same_rows(
        rejected_df,
        [(request_id, "Invalid timeframe parameter") for request_id in invalid_ids],
    )


@pytest.mark.parametrize("timeframe", ["", "1D", "2h", " 1h"])
def test_unknown_timeframe_is_rejected_before_reading_input(timeframe):
    with pytest.raises(ValueError, match="^Invalid timeframe parameter$"):
        service.history(None, "nowhere", "nowhere", "a", timeframe)


@pytest.mark.parametrize(
    ("timeframe", "columns"), [(None, ["date", "price"]), ("1y", ["day", "price"])]
)
def test_unknown_symbol_returns_empty_history(spark, odd_dir, timeframe, columns):
    args = spark, BAR_LOG.path(odd_dir), PRICE_TICKS.path(odd_dir), "unknown", timeframe
    assert service.history(*args).columns == columns
    assert service.history_json(*args) == "[]"


def expected_bodies(data_dir):
    fixed_rows = collect_rows(
        run_sql(data_dir, sql_definition(service_queries.latest_ten_bars))
    )
    calendar_rows = collect_rows(
        run_sql(data_dir, sql_definition(service_queries.calendar_price_history))
    )
    points = [
        (position, symbol, name, "date", label, price)
        for name, symbol, position, label, price in fixed_rows
    ]
    points += [
        (position, symbol, name, "day", label, price)
        for name, symbol, label, position, price in calendar_rows
    ]
    return group_by_key(
        (
            (symbol, timeframe),
            {
                key: label,
                "price": (
                    pytest.approx(p) if p is not None and math.isfinite(p) else None
                ),
            },
        )
        for _, symbol, timeframe, key, label, p in sorted(points)
    )


def test_published_responses(spark, data_dir):
    bodies = expected_bodies(data_dir)
    requests = read_dataset_rows(data_dir, HISTORY_REQUESTS)
    requested_keys = {
        (symbol.lower(), name or "1d")
        for _, _, symbol, name in requests
        if name in (None, *TIMEFRAMES)
    }
    rows = collect_rows(service_queries.history_json_responses(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(requested_keys)
    for symbol, timeframe, point_count, first_label, body in rows:
        expected = bodies.get((symbol, timeframe), [])
        assert (point_count, json.loads(body)) == (len(expected), expected)
        assert first_label == next(
            (point.get("date") or point["day"] for point in expected), None
        )


def test_store_lookups_match_precomputed_histories(spark, odd_dir, place):
    bars.compact_log(spark, BAR_LOG.path(odd_dir), place("store"))
    bodies = expected_bodies(odd_dir)
    for timeframe in TIMEFRAMES:
        body = service.history_json(
            spark,
            place("store"),
            PRICE_TICKS.path(odd_dir),
            "ZORVANITE",
            timeframe,
            NOW,
        )
        assert json.loads(body) == bodies["zorvanite", timeframe]
