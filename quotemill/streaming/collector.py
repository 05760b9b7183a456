"""Streaming collector that publishes quotes from listing pages as they land in a directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quotemill.operators.listings import quote_messages
from quotemill.sources.datasets import WATCHLIST
from quotemill.sources.files import require_locations
from quotemill.sources.pages import stream_pages
from quotemill.sources.topics import writable_topic
from quotemill.streaming.runner import StreamJob


def start_collector(
    job: StreamJob,
    pages: str,
    watchlist: str,
    topic: str,
    unreadable_as_null: bool = False,
) -> None:
    """Start the collector query as part of `job`."""
    target_topic = writable_topic(topic)
    page_stream = stream_pages(job.spark, pages)
    messages = quote_messages(
        page_stream, WATCHLIST.read(job.spark, watchlist), unreadable_as_null
    )
    job.start("collector", target_topic.stream_writer(messages))


def follow_pages(
    spark: SparkSession,
    pages: str,
    watchlist: str,
    topic: str,
    checkpoint: str,
    unreadable_as_null: bool = False,
    live: bool = False,
) -> None:
    """Publish a JSON message for every watchlist asset on each new page. In live mode, poll every ten seconds."""
    require_locations(
        pages=pages, watchlist=watchlist, topic=topic, checkpoint=checkpoint
    )
    with StreamJob(spark, checkpoint, live) as job:
        start_collector(job, pages, watchlist, topic, unreadable_as_null)
