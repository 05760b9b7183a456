"""Batch quote collection from an archive of listing pages."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quotemill.operators.listings import quote_messages
from quotemill.sources.datasets import WATCHLIST
from quotemill.sources.files import require_locations
from quotemill.sources.pages import read_pages
from quotemill.sources.topics import writable_topic


def collect(
    spark: SparkSession,
    pages: str,
    watchlist: str,
    topic: str,
    unreadable_as_null: bool = False,
) -> None:
    """Publish a JSON message for every watchlist asset on every page.

    Unparseable numbers are published as 0, or as null with `unreadable_as_null` so that averages exclude them.
    """
    require_locations(pages=pages, watchlist=watchlist, topic=topic)
    output_topic = writable_topic(topic)
    output_topic.publish(
        quote_messages(
            read_pages(spark, pages),
            WATCHLIST.read(spark, watchlist),
            unreadable_as_null,
        )
    )
