"""Test shard writes when a task fails and is retried."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from quotemill.llm.shards import list_shards, new_shard, open_shard


def test_task_retries_produce_one_complete_shard(spark, tmp_path, monkeypatch):
    def run_task_attempt(content, should_fail=False):
        with monkeypatch.context() as patch:
            patch.setattr(
                TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
            )
            with new_shard(tmp_path.as_uri(), ".bin") as (_, stream):
                stream.write(content)
                if should_fail:
                    raise OSError("executor lost")

    def read_shard_contents():
        return [
            open_shard(row.path).read()
            for row in list_shards(spark, str(tmp_path), "").collect()
        ]

    with pytest.raises(OSError, match="executor lost"):
        run_task_attempt(b"ha", should_fail=True)
    assert read_shard_contents() == []
    run_task_attempt(b"half and half")
    run_task_attempt(b"half and half")
    assert read_shard_contents() == [b"half and half"]
