"""Tests for tables, the bar store, topics and scratch space."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from quotemill.operators.bars import price_bars
from quotemill.session import temporary_settings
from quotemill.sources import scratch, tables
from quotemill.sources.datasets import PRICES
from quotemill.sources.files import Location
from quotemill.sources.store import BarStore
from quotemill.sources.tables import BatchId, Table
from quotemill.sources.topics import KafkaTopic, open_topic, writable_topic
from quotemill.timeframes import TIMEFRAMES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    group_by_key,
    collect_rows,
)


def create_key_value_df(spark, rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def test_upserts_remain_correct_through_compaction_and_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_WIDTH", 3)
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    rng, expected = random.Random(1), {"first": 0}
    table = Table(spark, str(tmp_path), ["key"])
    table.replace(create_key_value_df(spark, expected.items()))
    for i in range(11):
        updates = {
            key: rng.choice([i, None]) for key in rng.sample([None, "", *"abcdef"], 3)
        }
        table.add(create_key_value_df(spark, updates.items()))
        expected |= updates
    assert_same_rows(Table(spark, str(tmp_path)).read(), list(expected.items()))
    assert list(table.version.folders.values()) == [0, 9, 1, 1]
    assert sorted(map(str, tmp_path.glob("rows-*"))) == sorted(table.paths)


def test_cleanup_preserves_folders_from_previous_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    previous_df = Table(spark, str(tmp_path)).replace(
        create_key_value_df(spark, [("a", 1)])
    )
    assert_same_rows(
        Table(spark, str(tmp_path)).replace(create_key_value_df(spark, [("b", 2)])),
        [("b", 2)],
    )
    assert_same_rows(previous_df, [("a", 1)])


def test_batch_writes_are_idempotent_per_writer(spark, tmp_path):
    for batch_id in (
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("two", 0),
    ):
        Table(spark, str(tmp_path)).add(
            create_key_value_df(spark, [batch_id]), batch_id
        )
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), [("one", 0), ("one", 1), ("two", 0)]
    )


def test_empty_batch_is_committed_without_adding_folder(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    table.add(create_key_value_df(spark, [("a", 1)]), BatchId("one", 0))
    table.add(create_key_value_df(spark, []), BatchId("one", 1))
    assert table.has(BatchId("one", 1)) and len(table.paths) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(create_key_value_df(spark, [("a", 1)]))
    failing_df = create_key_value_df(spark, [("b", 2)]).withColumn(
        "value", raise_error("key").cast("int")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        Table(spark, str(tmp_path)).replace(failing_df)
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 1)])


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.add(create_key_value_df(spark, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.add(create_key_value_df(spark, [("b", 2)]))


def test_version_file_is_not_overwritten_after_stale_existence_check(
    spark, tmp_path, monkeypatch
):
    version_file = Location(spark, str(tmp_path / "version"))
    version_file.create_text("first")
    monkeypatch.setattr(Location, "exists", lambda _: False)
    with pytest.raises(FileExistsError):
        version_file.create_text("second")
    assert version_file.read_text() == "first"


def test_latest_version_is_found_past_version_1000(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    schema = create_key_value_df(spark, []).schema
    table.version = tables.TableVersion(998)
    table._version_file(table.version).create_text("{}")
    (tmp_path / "_versions" / "000000001").mkdir()
    for version_number in (999, 1000, 1001):
        table.publish({}, schema)
        assert Table(spark, str(tmp_path)).version.number == version_number


def test_bar_store_reads_only_files_for_requested_timeframe(spark, tmp_path):
    BarStore(spark, str(tmp_path)).replace(
        price_bars(create_df(spark, PRICES, [("a", timestamp_at(0), 1.0)]))
    )
    daily_bars_df = BarStore(spark, str(tmp_path), [TIMEFRAMES["1d"]]).read()
    assert [row.timeframe for row in daily_bars_df.collect()] == ["1d"]
    assert [
        row.timeframe
        for row in spark.read.parquet(*daily_bars_df.inputFiles()).collect()
    ] == ["1d"]


def test_kafka_url_is_parsed_into_options():
    topic = open_topic("kafka://one:9092,two:9092/quotes?startingOffsets=latest")
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "quotes",
        "startingOffsets": "latest",
    }
    assert topic.write_options["topic"] == "quotes"


def test_kafka_message_ids_are_unique_and_monotonic_per_partition(spark):
    records = [
        (partition, offset, timestamp_at(0), b"{}")
        for partition in (0, 1, 999)
        for offset in (0, 1, 10**12)
    ]
    messages_df = KafkaTopic.as_messages(
        spark.createDataFrame(
            records, "partition int, offset bigint, timestamp timestamp, value binary"
        )
    )
    ids = [row.message_id for row in messages_df.collect()]
    assert messages_df.columns == ["message_id", "received_at", "payload"]
    assert len(set(ids)) == 9 and all(
        ids[n : n + 3] == sorted(ids[n : n + 3]) for n in (0, 3, 6)
    )


def test_duplicate_jsonl_lines_get_unique_ids_monotonic_per_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{i // 3:03}\n" for i in range(300))
        )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "256",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for settings in ({}, small_split_settings):
        with temporary_settings(spark, settings):
            messages = sorted(
                collect_rows(
                    open_topic(f"jsonl:{tmp_path}").read(spark).drop("received_at")
                )
            )
        assert len(dict(messages)) == 600
        for lines in group_by_key((line[:1], line) for _, line in messages).values():
            assert lines == sorted(lines)


def test_archive_topic_is_read_only():
    with pytest.raises(ValueError, match="jsonl:"):
        writable_topic("/data/archive")


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.is_relative_to(checkpoint_dir) and scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3
