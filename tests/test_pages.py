"""Test page extraction against a reference document tree built with the standard library HTML parser."""

import json
import os
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser
from pathlib import Path
from statistics import fmean
from xml.etree.ElementTree import TreeBuilder

import pytest

from quotemill.jobs.collect import collect
from quotemill.operators.listings import listed_quotes, page_statuses
from quotemill.plans import live, pages, topic
from quotemill.plans.catalog import sql_definition
from quotemill.sources.datasets import HISTORY_REQUESTS, QUOTE_PAGES, WATCHLIST
from quotemill.streaming.collector import follow_pages
from quotemill.timeframes import FIXED_TIMEFRAMES, TIMEFRAMES
from tests.odd_data import NOW, render_listing_page, render_listing_row
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_parquet_file,
    floor_timestamp,
    create_df,
    group_by_key,
    collect_rows,
    run_sql,
    read_dataset_rows,
)

NUMERIC_CLEANUP_PATTERNS = {
    "price": r"[^\d.-]",
    "variation_1h": "%",
    "variation_24h": "%",
    "variation_7d": "%",
    "market_cap": "[,$]",
    "volume": r"[^\d.]",
}


class HtmlTreeParser(HTMLParser):
    VOID = ("img", "meta", "br")

    def __init__(self, text):
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<root>{text}</root>")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))
        if tag in self.VOID:
            self.builder.end(tag)

    def handle_endtag(self, tag):
        if tag not in self.VOID:
            self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def find_nested_element(element, *tags):
    for tag in tags:
        element = None if element is None else element.find(f".//{tag}")
    return element


def parse_row(row):
    """Return a table row's fields, or its rejection reason ("short" or "broken")."""
    cells = row.findall(".//td")
    if len(cells) < 9:
        return "short"
    image = find_nested_element(cells[2], "div", "a", "div", "img")
    elements = [
        find_nested_element(cells[2], "div", "a", "div", "p"),
        *[find_nested_element(cell, "span") for cell in cells[3:7]],
        [*cells[7].findall(".//span"), None, None][1],
        find_nested_element(cells[8], "div", "a", "p"),
    ]
    if image is None or None in elements:
        return "broken"
    texts = ["".join(element.itertext()).strip() for element in elements]
    return {
        "logo": image.get("src"),
        **dict(zip(["name", *NUMERIC_CLEANUP_PATTERNS], texts)),
    }


@cache
def read_page(text):
    if not text:
        return "no_html", []
    table = find_nested_element(HtmlTreeParser(text).root, "table")
    body = find_nested_element(table, "tbody")
    if body is None:
        return ("no_table" if table is None else "no_body"), []
    rows = [parse_row(row) for row in body.findall(".//tr")]
    return ("listing" if rows else "no_rows"), rows


def number(row, field):
    cleaned = re.sub(NUMERIC_CLEANUP_PATTERNS[field], "", row[field]).strip()
    return (
        float(cleaned)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.ASCII)
        else None
    )


def parse_numeric_fields(row):
    return [number(row, field) or 0.0 for field in NUMERIC_CLEANUP_PATTERNS]


def iter_valid_rows(data_dir):
    for page_id, _, text, fetched_at in read_dataset_rows(data_dir, QUOTE_PAGES):
        for row_no, row in enumerate(read_page(text)[1], 1):
            if isinstance(row, dict):
                yield page_id, row_no, fetched_at, row


def read_watchlist_names(data_dir):
    return {name.lower() for (name,) in read_dataset_rows(data_dir, WATCHLIST)}


def get_watchlist_rows(data_dir):
    names = read_watchlist_names(data_dir)
    first_matches = {}
    for page_id, _, fetched_at, row in iter_valid_rows(data_dir):
        if row["name"].lower() in names:
            first_matches.setdefault((page_id, row["name"].lower()), (fetched_at, row))
    return [(*key, *value) for key, value in first_matches.items()]


def test_every_complete_row_is_extracted(spark, data_dir):
    expected = [
        (*metadata, row["name"], row["logo"], *parse_numeric_fields(row))
        for *metadata, row in iter_valid_rows(data_dir)
    ]
    assert_same_rows(pages.extract_listing_quotes(spark, data_dir), expected)


def test_reject_report(spark, data_dir):
    expected = []
    for page_id, _, text, _ in read_dataset_rows(data_dir, QUOTE_PAGES):
        status, rows = read_page(text)
        short_count = rows.count("short")
        broken_count = rows.count("broken")
        expected.append(
            (
                page_id,
                status,
                short_count,
                broken_count,
                len(rows) - short_count - broken_count,
            )
        )
    assert_same_rows(pages.page_reject_report(spark, data_dir), expected)


def test_reports_unparseable_cells(spark, data_dir):
    expected = [
        (page_id, row_no, field, row["name"].lower(), row[field])
        for page_id, row_no, _, row in iter_valid_rows(data_dir)
        for field in NUMERIC_CLEANUP_PATTERNS
        if number(row, field) is None
    ]
    assert_same_rows(pages.unreadable_cells(spark, data_dir), expected)


def test_collector_publishes_first_row_per_watchlist_name(spark, data_dir):
    expected = [
        (
            row["name"],
            row["logo"],
            *parse_numeric_fields(row),
            f"{fetched_at:%Y-%m-%d %H:%M:%S}",
        )
        for _, _, fetched_at, row in get_watchlist_rows(data_dir)
    ]
    assert_same_rows(pages.scrape_pages_to_topic(spark, data_dir), expected)


def test_collector_output_is_unchanged_after_restart(spark, data_dir):
    expected = [
        (
            symbol,
            row["logo"],
            *parse_numeric_fields(row),
            floor_timestamp(fetched_at, 1),
        )
        for _, symbol, fetched_at, row in get_watchlist_rows(data_dir)
    ]
    assert_same_rows(live.stream_pages_to_topic(spark, data_dir), expected)


def test_watchlist_coverage(spark, data_dir):
    pages_per_day = Counter(
        row[3].date() for row in read_dataset_rows(data_dir, QUOTE_PAGES)
    )
    fetch_times = group_by_key(
        ((symbol, fetched_at.date()), fetched_at)
        for _, symbol, fetched_at, _ in get_watchlist_rows(data_dir)
    )
    expected = [
        (
            name,
            day,
            count,
            len(times := fetch_times.get((name, day), [])),
            max(times, default=None),
        )
        for name in read_watchlist_names(data_dir)
        for day, count in pages_per_day.items()
    ]
    assert_same_rows(pages.watchlist_coverage(spark, data_dir), expected)


def test_watchlist_suggestions(spark, data_dir):
    requests = set(read_dataset_rows(data_dir, HISTORY_REQUESTS))
    request_counts = Counter(
        symbol.lower()
        for _, _, symbol, timeframe in requests
        if timeframe in (None, *TIMEFRAMES)
    )
    listings = group_by_key(
        (row["name"].lower(), (fetched_at, page_id))
        for page_id, _, fetched_at, row in iter_valid_rows(data_dir)
    )
    names = request_counts.keys() & listings.keys() - read_watchlist_names(data_dir)
    expected = [
        (name, len(set(listings[name])), max(listings[name])[0], request_counts[name])
        for name in names
    ]
    assert expected
    assert_same_rows(pages.watchlist_suggestions(spark, data_dir), expected)


def test_reconciliation(spark, data_dir):
    quotes = run_sql(data_dir, sql_definition(topic.parse_quote_messages)).select(
        ["symbol", "ts", "price"]
    )
    published_prices = group_by_key(
        ((symbol, ts), price) for symbol, ts, price in collect_rows(quotes)
    )
    expected = []
    for page_id, symbol, fetched_at, row in get_watchlist_rows(data_dir):
        price, prices = parse_numeric_fields(row)[0], published_prices.get(
            (symbol, floor_timestamp(fetched_at, 1)), []
        )
        status = "delivered" if price in prices else "differs" if prices else "missing"
        expected.append((page_id, symbol, price, len(prices), status))
    assert_same_rows(pages.reconcile_pages_with_topic(spark, data_dir), expected)


def test_pages_to_history_end_to_end(spark, data_dir):
    labelled_prices = []
    for _, symbol, fetched_at, row in get_watchlist_rows(data_dir):
        ts = floor_timestamp(fetched_at, 1)
        price = parse_numeric_fields(row)[0]
        for timeframe in FIXED_TIMEFRAMES:
            start = floor_timestamp(ts, timeframe.seconds)
            lookback_windows = 10 if timeframe.name == "5min" else 11
            if (
                NOW - timedelta(seconds=lookback_windows * timeframe.seconds)
                <= start
                <= NOW
            ):
                labelled_prices.append(
                    ((symbol, timeframe.name), (f"{start:%Y-%m-%d %H:%M:%S}", price))
                )
        for name, lookback_days, label in (
            ("1m", 60, f"{ts:%Y-%m}"),
            ("1y", 365, f"{ts:%Y}"),
        ):
            if NOW - timedelta(days=lookback_days) <= ts <= NOW:
                labelled_prices.append(((symbol, name), (label, price)))
    expected = [
        (symbol, name, position, label, fmean(prices))
        for (symbol, name), points in group_by_key(labelled_prices).items()
        for position, (label, prices) in enumerate(
            sorted(group_by_key(points).items(), reverse=name not in ("1m", "1y")), 1
        )
        if position <= 10
    ]
    assert_same_rows(live.pages_to_history(spark, data_dir), expected)


@pytest.mark.parametrize(("unreadable_as_null", "volume"), [(False, 0.0), (True, None)])
def test_message_wire_format(spark, tmp_path, unreadable_as_null, volume):
    page = render_listing_page(
        render_listing_row("&Eacute;lan", volume="--", image="<img>")
    )
    pages_path = append_parquet_file(
        tmp_path / "pages", QUOTE_PAGES, [(1, "/", page, timestamp_at(61.9))]
    )
    watchlist_path = append_parquet_file(tmp_path / "watchlist", WATCHLIST, [("ÉLAN",)])
    collect(
        spark,
        pages_path,
        watchlist_path,
        f"jsonl:{tmp_path / 'topic'}",
        unreadable_as_null,
    )
    lines = [
        line
        for file in Path(tmp_path / "topic").glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [
        {
            "symbol": "Élan",
            "logo": None,
            "price": 1234.5,
            "variation_1h": 1.5,
            "variation_24h": -2.0,
            "variation_7d": 0.0,
            "Capitalisation boursière": 9000.0,
            "volume": volume,
            "timestamp": "2024-03-14 00:01:01",
        }
    ]


def test_saved_pages_use_file_mtime_as_timestamp(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "front.html").write_text(
        render_listing_page(render_listing_row("Élan")), encoding="utf-8"
    )
    os.utime(tmp_path / "pages" / "front.html", (1710374461, 1710374461))
    inputs = f"html:{tmp_path / 'pages'}", append_parquet_file(
        tmp_path / "watchlist", WATCHLIST, [("élan",)]
    )
    collect(spark, *inputs, f"jsonl:{tmp_path / 'once'}")
    follow_pages(
        spark, *inputs, f"jsonl:{tmp_path / 'followed'}", str(tmp_path / "checkpoint")
    )
    for name in ("once", "followed"):
        (message,) = [
            json.loads(row.value)
            for row in spark.read.text(str(tmp_path / name)).collect()
        ]
        assert (message["symbol"], message["timestamp"]) == (
            "Élan",
            "2024-03-14 00:01:01",
        )


def test_extraction_tolerates_malformed_pages(spark):
    # Synthetic adversarial pages: truncated at every offset, deeply nested, or full of unclosed markup.
    valid_page = render_listing_page(render_listing_row("Kept"))
    fragments = [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "&#",
        "&a",
        " ",
        "<td>",
        "<span>",
        "\x01",
        "\x02\x03",
    ]
    malformed_pages = [valid_page[:offset] for offset in range(len(valid_page))] + [
        "<table>" * 20_000 + "</table>" * 20_000
    ]
    malformed_pages += [
        render_listing_page(
            render_listing_row("Flooded", price=f"1{fragment * 100_000}1")
        )
        for fragment in fragments
    ]
    pages_df = create_df(
        spark,
        QUOTE_PAGES,
        [
            (page_id, "/", text, timestamp_at(0))
            for page_id, text in enumerate([valid_page, *malformed_pages])
        ],
    )
    assert len(page_statuses(pages_df).collect()) == len(malformed_pages) + 1
    assert (0, "Kept") in [
        (row.page_id, row.name) for row in listed_quotes(pages_df).collect()
    ]
