"""Queries over the archive of listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.collect import collect
from quotemill.operators import audits, listings, messages, requests
from quotemill.sources.datasets import (
    HISTORY_REQUESTS,
    QUOTE_MESSAGES,
    QUOTE_PAGES,
    WATCHLIST,
)
from quotemill.sources.scratch import scratch_folder
from quotemill.sources.topics import FOLDER_PREFIX, open_topic


def scrape_pages_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the watchlist quotes from all pages to a topic and return the raw message fields."""
    topic = FOLDER_PREFIX + scratch_folder(spark, "topic")
    collect(spark, QUOTE_PAGES.path(data_dir), WATCHLIST.path(data_dir), topic)
    published_df = messages.extract_raw_fields(open_topic(topic).read(spark))
    return published_df.select(*messages.QUOTE_FIELDS).withColumnRenamed(
        "ts", "ts_text"
    )


def extract_listing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all quotes from every page, without filtering by the watchlist."""
    return listings.listed_quotes(QUOTE_PAGES.load(spark, data_dir))


def page_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status of each page to detect blocked requests and layout changes."""
    return listings.page_statuses(QUOTE_PAGES.load(spark, data_dir))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-numeric cells that the collector coerces to 0."""
    return listings.unreadable_numbers(QUOTE_PAGES.load(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each watchlist asset was found per day, to detect typos and delistings."""
    return audits.daily_coverage(
        QUOTE_PAGES.load(spark, data_dir), WATCHLIST.load(spark, data_dir)
    )


def watchlist_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested assets that appear on the fetched pages but are missing from the watchlist."""
    valid = requests.valid_requests(
        requests.deduplicate_requests(HISTORY_REQUESTS.load(spark, data_dir))
    )
    return audits.requested_unwatched_assets(
        QUOTE_PAGES.load(spark, data_dir), WATCHLIST.load(spark, data_dir), valid
    )


def page_poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how closely the collector met its ten-second polling interval, per URL and day."""
    return audits.poll_intervals(QUOTE_PAGES.load(spark, data_dir))


def reconcile_pages_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watchlist quote on a page reached the topic and whether the prices match."""
    pages_df = QUOTE_PAGES.load(spark, data_dir)
    watchlist_df = WATCHLIST.load(spark, data_dir)
    return audits.reconcile_deliveries(
        pages_df, watchlist_df, QUOTE_MESSAGES.load(spark, data_dir)
    )
