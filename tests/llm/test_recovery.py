"""Test that operators that assign row IDs or write files return the same results after executor loss."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from quotemill.llm import queries
from tests.support import assert_same_rows, collect_rows

QUERIES = [
    queries.archived_pages,
    queries.benchmark_leaks,
    queries.near_copies,
    queries.repeated_passages,
    queries.text_scores,
]


@contextmanager
def losing_work(spark):
    """Simulate executor loss once in every other job by killing tasks and unregistering shuffle output.

    Yields the list of affected job IDs.
    """
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    finished, affected_jobs = Event(), []

    def inject_failures():
        while not finished.wait(0.02):
            for job in tracker.getActiveJobsIds():
                if job % 2 and job not in affected_jobs:
                    affected_jobs.append(job)
                    context.env().mapOutputTracker().removeOutputsOnExecutor(
                        context.env().executorId()
                    )
                    for task in (
                        context.taskScheduler()
                        .taskIdToTaskSetManager()
                        .keySet()
                        .toArray()
                    ):
                        context.killTaskAttempt(task, False, "lost in a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            finished.set()
        future.result()


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_executor_loss(spark, sample_dir, query):
    expected = collect_rows(query(spark, sample_dir))
    with losing_work(spark) as affected_jobs:
        actual = collect_rows(query(spark, sample_dir))
    assert affected_jobs
    assert_same_rows(actual, expected)
