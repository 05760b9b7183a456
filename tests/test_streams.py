"""Streaming jobs across micro-batches, restarts, replays and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.jobs import prices, service, upkeep
from quotemill.operators.bars import BAR_COLUMNS, price_bars
from quotemill.operators.closes import daily_closes
from quotemill.plans import live
from quotemill.plans.catalog import sql_definition
from quotemill.session import temporary_settings
from quotemill.sources import tables
from quotemill.sources.datasets import (
    HISTORY_REQUESTS,
    PRICE_TICKS,
    QUOTE_MESSAGES,
    QUOTE_PAGES,
    WATCHLIST,
)
from quotemill.sources.store import BarStore
from quotemill.sources.tables import Table
from quotemill.streaming import alerts, consumer, pushes, sessions, views
from quotemill.streaming.collector import start_collector
from quotemill.streaming.runner import LARGE_STATE_SETTINGS, StreamJob
from quotemill.timeframes import DAY, FIXED_TIMEFRAMES, HOUR, WEEK
from tests.odd_data import render_listing_page, render_listing_row
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    append_parquet_file,
    create_df,
    payload,
    collect_rows,
    run_sql,
    read_dataset_rows,
)


class FakeQuoteTopic:
    """A topic that a test adds quotes to, with places for a job's output and checkpoint."""

    def __init__(self, folder):
        self.folder = folder
        self.topic, self.output, self.checkpoint = (
            str(folder / name) for name in ("topic", "output", "checkpoint")
        )
        self.places = self.topic, self.output, self.checkpoint
        self.sent = 0

    def send(self, *quotes):
        """Each quote is a symbol, its time in seconds from the start, and a price."""
        rows = [
            (self.sent + n, timestamp_at(s), payload(symbol, timestamp_at(s), price))
            for n, (symbol, s, price) in enumerate(quotes, 1)
        ]
        self.sent += len(rows)
        append_parquet_file(self.topic, QUOTE_MESSAGES, rows)

    def forget_last_commits(self):
        """Leave the checkpoints as a crash between writing a micro-batch and recording it would."""
        for commits in Path(self.checkpoint).glob("*/commits"):
            last = max(int(file.name) for file in commits.glob("[0-9]*"))
            for name in (f"{last}", f".{last}.crc"):
                (commits / name).unlink(missing_ok=True)


@pytest.fixture
def feed(tmp_path):
    return FakeQuoteTopic(tmp_path)


@contextmanager
def running_live(spark, job, *arguments, **options):
    """Run a live job beside the test. Yields a function that waits up to a minute for a condition."""

    def wait_until(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert not outcome.done(), outcome.exception()
            assert time.monotonic() < deadline
            time.sleep(0.3)

    with ThreadPoolExecutor(1) as pool:
        outcome = pool.submit(job, spark, *arguments, **options, live=True)
        try:
            yield wait_until
        finally:
            while not outcome.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)


def read_minute_bars(spark, store):
    return [
        row[2::2]
        for row in sorted(
            collect_rows(BarStore(spark, store, FIXED_TIMEFRAMES[1:2]).read())
        )
    ]


def test_open_bars_survive_restarts_and_closed_ones_refuse_late_quotes(spark, feed):
    feed.send(("A", 10, 10), ("a", 50, 20), ("a", 180, 100))
    assert consumer.consume(spark, *feed.places) == {"stored": 3, "not_stored": 0}
    feed.send(("a", 40, 999), ("a", 119, 888), ("a", 120, 7), ("a", 190, 200))
    consumer.consume(spark, *feed.places)
    expected = [
        (timestamp_at(0), 15.0),
        (timestamp_at(120), 7.0),
        (timestamp_at(180), 150.0),
    ]
    assert read_minute_bars(spark, feed.output) == expected

    before = collect_rows(BarStore(spark, feed.output).read())
    feed.forget_last_commits()
    consumer.consume(spark, *feed.places)
    assert_same_rows(BarStore(spark, feed.output).read(), before)
    assert PRICE_TICKS.read(spark, f"{feed.output}/price").count() == 7


def test_bars_survive_a_restart_with_the_state_store_used_on_clusters(spark, feed):
    with temporary_settings(spark, LARGE_STATE_SETTINGS):
        feed.send(("a", 10, 10))
        consumer.consume(spark, *feed.places)
        feed.send(("a", 20, 30))
        consumer.consume(spark, *feed.places)
    assert read_minute_bars(spark, feed.output) == [(timestamp_at(0), 20.0)]
    assert list(Path(feed.checkpoint).rglob("*.changelog"))


def test_the_consumer_carries_on_after_its_prices_were_maintained_in_place(spark, feed):
    raw = f"{feed.output}/price"
    now = timestamp_at(400 * DAY + HOUR)
    feed.send(("a", 0, 100), ("a", 400 * DAY, 1), ("a", 400 * DAY, 1))
    consumer.consume(spark, *feed.places)
    lost = append_parquet_file(
        feed.folder / "lost",
        QUOTE_MESSAGES,
        [(9, timestamp_at(0), payload("a", timestamp_at(400 * DAY + 5), 4))],
    )
    prices.expire(spark, raw, str(feed.folder / "archive"), raw, now)
    prices.merge_topic(spark, raw, lost, raw)
    prices.dedupe(spark, raw, raw, str(feed.folder / "quarantine"))
    feed.forget_last_commits()
    consumer.consume(spark, *feed.places)
    feed.send(("A", 400 * DAY + 9, 7))
    consumer.consume(spark, *feed.places)
    assert sorted(
        {
            row.tick_id: row.price for row in PRICE_TICKS.read(spark, raw).collect()
        }.values()
    ) == [1, 4, 7]
    for timeframe, price in (("1d", 3), ("1m", 4)):
        assert [
            row.price
            for row in service.history(
                spark, feed.output, raw, "a", timeframe, now
            ).collect()
        ] == [price]


def test_the_price_table_keeps_few_files_over_many_micro_batches(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_WIDTH", 3)
    for number in range(19):
        feed.send(("a", number, number))
    consumer.store_prices(
        spark, f"{feed.topic}?maxFilesPerTrigger=1", feed.output, feed.checkpoint
    )
    stored = PRICE_TICKS.read(spark, feed.output)
    assert (stored.count(), len(stored.inputFiles())) == (19, 3)


def test_feed_days_beyond_the_retention_are_listed_as_unused(spark, tmp_path):
    old, recent = (
        tmp_path / "feed" / f"written_on={day}"
        for day in ("2020-01-01", datetime.now().date())
    )
    for folder in (old, recent):
        folder.mkdir(parents=True)
    assert upkeep.unused_folders(spark, str(tmp_path)) == [str(old)]


def all_tables_have_bars(spark, store):
    return all(table.paths for table in BarStore(spark, store).tables.values())


def test_a_live_consumer_fills_every_table_at_its_start(spark, feed):
    feed.send(("a", 0, 1))
    with running_live(spark, consumer.consume, *feed.places) as wait_until:
        wait_until(lambda: all_tables_have_bars(spark, feed.output))


def test_a_live_chain_fills_every_table_at_its_start(spark, feed):
    pages = append_parquet_file(
        feed.folder / "pages",
        QUOTE_PAGES,
        [(1, "/", render_listing_page(render_listing_row("A")), timestamp_at(0))],
    )
    watchlist = append_parquet_file(feed.folder / "watchlist", WATCHLIST, [("a",)])
    places = f"jsonl:{feed.topic}", feed.output, feed.checkpoint
    with running_live(
        spark, consumer.run_chain, pages, watchlist, *places
    ) as wait_until:
        wait_until(lambda: all_tables_have_bars(spark, feed.output))


def test_a_live_consumer_starts_all_its_queries_on_an_empty_topic(spark, feed):
    Path(feed.topic).mkdir()
    with running_live(spark, consumer.consume, *feed.places) as wait_until:
        wait_until(lambda: len(spark.streams.active) == len(FIXED_TIMEFRAMES) + 2)


def test_quotes_from_before_1970_count_in_streams_as_in_batches(spark, feed):
    early = int((datetime(1969, 7, 20) - START).total_seconds())
    feed.send(("a", early, 1), ("a", early + 1, 3), ("a", 0, 5))
    consumer.consume(spark, *feed.places)
    in_batch = price_bars(PRICE_TICKS.read(spark, f"{feed.output}/price")).select(
        *BAR_COLUMNS
    )
    assert_same_rows(BarStore(spark, feed.output).read(), in_batch)
    assert in_batch.count() == 2 * len(FIXED_TIMEFRAMES)

    def run(view, *inputs):
        return view(
            spark,
            feed.topic,
            *inputs,
            *(str(feed.folder / view.__name__ / name) for name in ("out", "state")),
        )

    assert ("a", timestamp_at(early), 2, 2.0) in collect_rows(
        run(views.keep_deduplicated_bars)
    )
    assert_same_rows(
        run(views.archive_candles), [("a", timestamp_at(early), 1.0, 3.0, 1.0, 3.0, 2)]
    )
    assert (
        run(
            views.keep_sliding_averages,
            append_parquet_file(feed.folder / "watchlist", WATCHLIST, [("a",)]),
        ).count()
        == 24
    )


def test_the_stored_prices_serve_as_ticks(spark, feed):
    feed.send(("a", 5, 1), ("a", 5, 2), ("a", 0, 3))
    consumer.store_prices(spark, *feed.places)
    assert_same_rows(
        daily_closes(PRICE_TICKS.read(spark, feed.output)),
        [("a", timestamp_at(0).date(), 2.0)],
    )


def test_a_backlog_can_be_taken_a_file_at_a_time(spark, feed):
    feed.send(("a", 0, 1))
    feed.send(("b", 0, 1))
    log = views.log_daily_bars(
        spark, f"{feed.topic}?maxFilesPerTrigger=1", feed.output, feed.checkpoint
    )
    assert sorted(row.delivery for row in log.collect()) == [1, 2]


def test_closed_windows_release_their_state(spark, feed):
    feed.send(*[("a", week * WEEK, 1) for week in (0, 1, 2, 9)])
    with StreamJob(spark, feed.checkpoint) as job:
        consumer.start_consumer(job, feed.topic, feed.output)
    for timeframe in FIXED_TIMEFRAMES:
        assert (
            job.queries[timeframe.table].lastProgress.stateOperators[0].numRowsTotal
            == 1
        )


def test_a_failure_in_one_timeframe_ends_the_whole_job(spark, feed, monkeypatch):
    def add(table, rows, batch=None):
        if table.location.path.endswith("30min"):
            raise OSError("disk full")
        write(table, rows, batch)

    write = Table.add
    feed.send(("a", 0, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Table, "add", add)
        consumer.consume(spark, *feed.places, live=True)
    assert spark.streams.active == []
    consumer.consume(spark, *feed.places)
    assert BarStore(spark, feed.output).read().count() == len(FIXED_TIMEFRAMES)


def test_the_consumer_refuses_to_start_without_its_locations(spark):
    with pytest.raises(ValueError, match="store, checkpoint"):
        consumer.consume(spark, "topic", "", None)


def test_a_live_collector_picks_up_new_pages(spark, feed):
    def wait_for(count):
        deadline = time.monotonic() + 60
        while (
            sum(
                p.sources[0].numInputRows
                for p in job.queries["collector"].recentProgress
            )
            < count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    page = render_listing_page(render_listing_row("A"))
    pages = append_parquet_file(
        feed.folder / "pages", QUOTE_PAGES, [(1, "/", page, timestamp_at(0))]
    )
    watchlist = append_parquet_file(feed.folder / "watchlist", WATCHLIST, [("a",)])
    with StreamJob(spark, feed.checkpoint, live=True) as job:
        start_collector(job, pages, watchlist, f"jsonl:{feed.topic}")
        wait_for(1)
        append_parquet_file(pages, QUOTE_PAGES, [(2, "/", page, timestamp_at(10))])
        wait_for(2)
        job.queries["collector"].stop()
    assert spark.read.text(feed.topic).count() == 2


def test_messages_without_a_time_are_counted(spark, feed):
    # Made-up broken payloads.
    append_parquet_file(
        feed.topic,
        QUOTE_MESSAGES,
        [(-1, timestamp_at(0), None), (-2, timestamp_at(0), b'{"timestamp": "soon"}')],
    )
    feed.send(("a", 0, 1))
    assert consumer.store_prices(spark, *feed.places) == {"stored": 1, "not_stored": 2}


def read_prices(spark, topic, prices, checkpoint):
    consumer.store_prices(spark, topic, prices, checkpoint)
    return PRICE_TICKS.read(spark, prices)


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (read_prices, live.stream_topic_to_prices),
        (views.keep_latest_quotes, live.stream_latest_quotes),
        (views.keep_ingest_health, live.stream_ingest_health),
        (sessions.track_sessions, live.stream_feed_sessions),
        (alerts.raise_alerts, live.stream_price_jump_alerts),
    ],
)
def test_the_cut_into_batches_and_their_replay_do_not_matter(
    spark, odd_dir, feed, job, query
):
    messages = sorted(
        read_dataset_rows(odd_dir, QUOTE_MESSAGES),
        key=lambda message: (message[1], message[0]),
    )
    for start in range(0, len(messages), 450):
        append_parquet_file(feed.topic, QUOTE_MESSAGES, messages[start : start + 450])
        feed.forget_last_commits()
        job(spark, *feed.places)
        result = job(spark, *feed.places)
    assert_same_rows(result, run_sql(odd_dir, sql_definition(query)))


def test_a_replayed_batch_adds_nothing_to_the_update_log(spark, feed):
    feed.send(("a", 0, 1), ("a", 9 * DAY, 5))
    views.log_daily_bars(spark, *feed.places)
    feed.forget_last_commits()
    views.log_daily_bars(spark, *feed.places)
    feed.send(("a", 5, 3))
    log = views.log_daily_bars(spark, *feed.places)
    assert_same_rows(
        log,
        [
            (1, "a", timestamp_at(0), 1.0),
            (1, "a", timestamp_at(9 * DAY), 5.0),
            (2, "a", timestamp_at(0), 2.0),
        ],
    )


def test_repeats_are_recognised_across_restarts(spark, feed):
    feed.send(("a", 0, 1), ("a", 130, 10), ("A", 130, 10))
    views.keep_deduplicated_bars(spark, *feed.places)
    feed.send(
        ("a", 130, 10),
        ("a", 130, 20),
        ("a", 0, 1),
        ("a", 1, 50),
        ("a", 65, 4),
        ("a", 65, 4),
    )
    bars = views.keep_deduplicated_bars(spark, *feed.places)
    assert_same_rows(
        bars,
        [
            ("a", timestamp_at(0), 1, 1.0),
            ("a", timestamp_at(60), 1, 4.0),
            ("a", timestamp_at(120), 2, 15.0),
        ],
    )


def test_sliding_windows_take_quotes_up_to_an_hour_late(spark, feed):
    watchlist = append_parquet_file(
        feed.folder / "watchlist", WATCHLIST, [("A",), ("a",)]
    )
    feed.send(("a", 3 * HOUR, 10), ("unwatched", 9 * HOUR, 1))
    views.keep_sliding_averages(
        spark, feed.topic, watchlist, feed.output, feed.checkpoint
    )
    feed.send(("a", 3 * HOUR, 20), ("a", HOUR + 300, 7), ("a", 0, 99))
    windows = views.keep_sliding_averages(
        spark, feed.topic, watchlist, feed.output, feed.checkpoint
    )
    expected = [
        (
            "a",
            timestamp_at(3 * HOUR - 300 * n),
            timestamp_at(4 * HOUR - 300 * n),
            2,
            15.0,
        )
        for n in range(12)
    ]
    assert_same_rows(
        windows,
        [
            *expected,
            ("a", timestamp_at(HOUR + 300), timestamp_at(2 * HOUR + 300), 1, 7.0),
        ],
    )


def test_a_candle_is_archived_once_when_it_closes(spark, feed):
    feed.send(("a", 10, 5), ("a", 2 * HOUR - 1, 1))
    assert views.archive_candles(spark, *feed.places).collect() == []
    feed.send(("a", 5, 7), ("a", 20, 6), ("a", 2 * HOUR, 1))
    views.archive_candles(spark, *feed.places)
    feed.send(("a", 30, 99))
    assert_same_rows(
        views.archive_candles(spark, *feed.places),
        [("a", timestamp_at(0), 7.0, 7.0, 5.0, 6.0, 3)],
    )


def test_a_late_quote_merges_sessions(spark, feed):
    feed.send(("a", 100, 1), ("a", 220, 2), ("a", 281, 9), ("b", 100, 5))
    assert sessions.track_sessions(spark, *feed.places).count() == 4
    feed.send(("a", 160, 3), ("a", 40, 6), ("b", 100, 7))
    expected = [
        ("a", timestamp_at(40), timestamp_at(220), 4, 3.0),
        ("a", timestamp_at(281), timestamp_at(281), 1, 9.0),
        ("b", timestamp_at(100), timestamp_at(100), 2, 6.0),
    ]
    assert_same_rows(sessions.track_sessions(spark, *feed.places), expected)


def test_a_late_quote_fetches_only_sessions_of_its_own_symbol(spark, feed):
    feed.send(*[(symbol, hour * HOUR, 1) for symbol in "ab" for hour in range(5)])
    sessions.track_sessions(spark, *feed.places)
    quotes = create_df(
        spark,
        PRICE_TICKS,
        [
            (1, "a", timestamp_at(HOUR + 60), 1.0),
            (2, "b", timestamp_at(4 * HOUR + 9), 1.0),
        ],
    )
    near = sessions.overlapping_sessions(
        Table(spark, feed.output), sessions.partial_sessions(quotes, 60), 60
    )
    assert_same_rows(
        near.select("symbol", "first_ts"),
        [("a", timestamp_at(HOUR)), ("b", timestamp_at(4 * HOUR))],
    )


def test_an_alert_is_not_repeated_when_the_job_dies_before_remembering(
    spark, feed, monkeypatch
):
    def add(table, rows, batch=None):
        if table.key:
            raise OSError("disk full")
        write(table, rows, batch)

    write = Table.add
    feed.send(("a", 0, 100), ("a", 1, 200))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "add", add)
        alerts.raise_alerts(spark, *feed.places)
    alerts.raise_alerts(spark, *feed.places)
    feed.send(("a", 1, 900), ("a", 2, 100))
    expected = [
        (2, "a", timestamp_at(1), 100.0, 200.0, 2.0),
        (4, "a", timestamp_at(2), 200.0, 100.0, 0.5),
    ]
    assert_same_rows(alerts.raise_alerts(spark, *feed.places), expected)


def test_a_silence_is_reported_once_when_late_quotes_can_no_longer_end_it(spark, feed):
    feed.send(("a", 0, 1), ("b", 0, 2), ("c", DAY + HOUR - 1, 3))
    assert alerts.report_silences(spark, *feed.places).collect() == []
    feed.send(("b", DAY, 4), ("c", DAY + HOUR, 5))
    alerts.report_silences(spark, *feed.places)
    feed.send(("a", DAY + HOUR, 6))
    assert_same_rows(
        alerts.report_silences(spark, *feed.places), [("a", timestamp_at(0), 1.0)]
    )


def test_a_feed_that_dies_altogether_raises_alerts_when_live(spark, feed):
    feed.send(("a", 0, 1), ("b", 5, 2))
    quiet = alerts.report_silences(spark, *feed.places)
    assert quiet.collect() == []
    with running_live(spark, alerts.report_silences, *feed.places) as wait_until:
        wait_until(lambda: spark.read.schema(quiet.schema).parquet(feed.output).count())
    assert_same_rows(
        alerts.report_silences(spark, *feed.places),
        [("a", timestamp_at(0), 1.0), ("b", timestamp_at(5), 2.0)],
    )


def test_an_earlier_quote_in_a_later_batch_takes_over_the_push(spark, feed):
    log = append_parquet_file(
        feed.folder / "requests", HISTORY_REQUESTS, [(1, timestamp_at(0), "a", None)]
    )
    feed.send(("a", 30, 1))
    pushes.push_quotes(spark, log, *feed.places)
    waiting = Table(spark, f"{feed.checkpoint}/waiting").paths
    feed.send(("a", 5, 2), ("a", 40, 3))
    assert_same_rows(
        pushes.push_quotes(spark, log, *feed.places).select("price", "wait_ms"),
        [(2.0, 5000)],
    )
    assert Table(spark, f"{feed.checkpoint}/waiting").paths[:-1] == waiting


def test_a_live_job_does_not_hold_quotes_for_an_idle_request_stream(spark, feed):
    def waiting_times():
        table = Table(spark, f"{feed.checkpoint}/waiting")
        return sorted(collect_rows(table.read().select("at"))) if table.exists() else []

    log = append_parquet_file(
        feed.folder / "requests", HISTORY_REQUESTS, [(1, timestamp_at(0), "a", None)]
    )
    feed.send(("a", 30, 1))
    with running_live(spark, pushes.push_quotes, log, *feed.places) as wait_until:
        wait_until(waiting_times)
        feed.send(("a", DAY, 1))
        wait_until(lambda: waiting_times() == [(timestamp_at(DAY),)])


def test_requests_and_quotes_wait_for_each_other_and_are_then_released(spark, feed):
    def ask(*requests):
        lines = [
            (number, timestamp_at(seconds), symbol, None)
            for number, seconds, symbol in requests
        ]
        log = append_parquet_file(feed.folder / "requests", HISTORY_REQUESTS, lines)
        return pushes.push_quotes(spark, log, *feed.places).select(
            "request_id", "price", "wait_ms"
        )

    feed.send(("a", 5, 1), ("c", 8, 3))
    assert_same_rows(ask((1, 0, "A"), (2, 0, "b"), (4, 0, "d")), [(1, 1.0, 5000)])
    feed.send(("a", 6, 9), ("b", 60, 2), ("d", 61, 4))
    expected = [(1, 1.0, 5000), (2, 2.0, 60_000), (3, 3.0, 0)]
    assert_same_rows(ask((1, 0, "A"), (3, 8, "c")), expected)

    feed.forget_last_commits()
    ask()
    feed.send(("e", 1000, 1))
    ask((5, 1000, "f"))
    assert Table(spark, f"{feed.checkpoint}/waiting").read().count() == 2
    assert_same_rows(ask((1, 0, "A")), expected)
