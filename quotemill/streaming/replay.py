"""Replay an archive through a streaming job in incremental batches, stopping the job after each one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

from quotemill.sources.scratch import scratch_folder

Result = TypeVar("Result")


def replay(batches: Sequence[DataFrame], run_job: Callable[[str], Result]) -> Result:
    """Append each batch unchanged to a scratch directory, calling `run_job` on it each time. Returns the last result.

    This reproduces the input that a scheduled job saw on each run, and therefore the rows it dropped as late.
    """
    input_dir = scratch_folder(batches[0].sparkSession, "inbox")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        result = run_job(input_dir)
    return result
