"""Quote extraction from HTML listing pages.

Each page is parsed within its own row using array functions. Extraction is therefore stateless and needs
no shuffle, so the same code handles both the page archive and the stream of new pages.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    forall,
    from_json,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from quotemill.functions import markup
from quotemill.functions.arrays import array_distinct_by
from quotemill.functions.binding import with_pushdown_barrier, let
from quotemill.functions.numbers import parse_decimal
from quotemill.operators.messages import encode_quotes


class FieldSelector(NamedTuple):
    """A field's location in a listing row: the `cell` index, a tag `path`, and the `nth` match of the last tag."""

    cell: int
    path: str
    noise: str | None = None
    nth: int = 1


# The layout of a listing row. `noise` is a regex for the characters to strip before parsing a number.
FIELD_SELECTORS = {
    "name": FieldSelector(2, "div a div p"),
    "logo": FieldSelector(2, "div a div img"),
    "price": FieldSelector(3, "span", noise=r"[^\p{Nd}.-]"),
    "variation_1h": FieldSelector(4, "span", noise="%"),
    "variation_24h": FieldSelector(5, "span", noise="%"),
    "variation_7d": FieldSelector(6, "span", noise="%"),
    "market_cap": FieldSelector(7, "span", noise="[,$]", nth=2),
    "volume": FieldSelector(8, "div a p", noise=r"[^\p{Nd}.]"),
}
NUMBER_FIELDS = tuple(name for name, field in FIELD_SELECTORS.items() if field.noise)
_LISTING_PATH = ("table", "tbody")
_MIN_CELLS = 1 + max(field.cell for field in FIELD_SELECTORS.values())


def _locate_fields(cells: Column, index: Column) -> Column:
    """Build a struct of a row's `row_no`, cell count (`cells`) and field `elements`, with null for missing ones."""
    selectors = [
        {"cell": field.cell, "path": field.path.split(), "nth": field.nth}
        for field in FIELD_SELECTORS.values()
    ]

    def apply_fallback(match: Column, selector: Column) -> Column:
        return when(
            match == "",
            markup.find(cells[selector["cell"]], selector["path"], selector["nth"]),
        ).otherwise(match)

    elements = zip_with(
        array(
            *[
                markup.find_fast(
                    get(cells, selector["cell"]), selector["path"], selector["nth"]
                )
                for selector in selectors
            ]
        ),
        from_json(
            lit(json.dumps(selectors)),
            "array<struct<cell: int, path: array<string>, nth: int>>",
        ),
        apply_fallback,
    )
    return struct(
        (index + 1).alias("row_no"),
        size(cells).alias("cells"),
        elements.alias("elements"),
    )


@cache
def _located_rows() -> Column:
    rows = markup.find_all(col("html"), "tr", inside=_LISTING_PATH)
    return transform(
        transform(rows, lambda row: markup.find_all(row, "td")), _locate_fields
    )


def _is_complete(row: Column) -> Column:
    return forall(row["elements"], lambda element: element.isNotNull())


@cache
def _complete_rows() -> Column:
    """Return the page's complete rows, each with `row_no`, `logo` and the text of its other fields."""

    def parse_row(row: Column) -> Column:
        def to_struct(texts: Column) -> Column:
            values = [
                texts[i] if name == "logo" else markup.trim_whitespace(texts[i])
                for i, name in enumerate(FIELD_SELECTORS)
            ]
            return struct(
                row["row_no"].alias("row_no"),
                *[value.alias(name) for value, name in zip(values, FIELD_SELECTORS)],
            )

        extractors = [
            markup.written_source if name == "logo" else markup.written_text
            for name in FIELD_SELECTORS
        ]
        raw_texts = array(
            *[extractor(row["elements"][i]) for i, extractor in enumerate(extractors)]
        )
        return let(transform(raw_texts, markup.decode_entities), to_struct)

    return transform(F.filter(_located_rows(), _is_complete), parse_row)


def _parse_number(field_name: str) -> Column:
    return parse_decimal(
        regexp_replace(field_name, FIELD_SELECTORS[field_name].noise, "")
    )


def _extract_quotes(
    pages: DataFrame, rows: Column, unreadable: float | None
) -> DataFrame:
    numeric_cols = [
        coalesce(_parse_number(name), lit(unreadable)).alias(name)
        for name in NUMBER_FIELDS
    ]
    raw_quotes = pages.select("page_id", "fetched_at", inline(rows))
    return raw_quotes.select(
        "page_id", "row_no", "fetched_at", "name", "logo", *numeric_cols
    )


def listed_quotes(pages: DataFrame, unreadable: float | None = 0.0) -> DataFrame:
    """Extract a quote from every listing row with no missing elements. Unparseable numbers default to `unreadable`."""
    return _extract_quotes(pages, _complete_rows(), unreadable)


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist's distinct lowercased asset names as `symbol`."""
    return watchlist.select(lower("asset_name").alias("symbol")).distinct()


def filter_watched(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter to rows whose `symbol` is on the watchlist. Spark broadcasts the watchlist if its files are small."""
    return df.join(
        watchlist.select(lower("asset_name").alias("symbol")), "symbol", "left_semi"
    )


def first_quotes(pages: DataFrame, unreadable: float | None = 0.0) -> DataFrame:
    """Extract quotes deduplicated per page by `symbol` (the lowercased name), keeping the first complete row."""
    rows = array_distinct_by(_complete_rows(), lambda row: lower(row["name"]))
    return _extract_quotes(pages, rows, unreadable).withColumn("symbol", lower("name"))


def watched_quotes(
    pages: DataFrame, watchlist: DataFrame, unreadable: float | None = 0.0
) -> DataFrame:
    """Return `first_quotes` filtered to the watchlist."""
    return filter_watched(first_quotes(pages, unreadable), watchlist)


def quote_messages(
    pages: DataFrame, watchlist: DataFrame, unreadable_as_null: bool = False
) -> DataFrame:
    """Encode the watched quotes as JSON messages for publishing, preserving each name's original case."""
    quotes = watched_quotes(pages, watchlist, None if unreadable_as_null else 0.0)
    return encode_quotes(
        quotes.withColumns({"symbol": col("name"), "ts": col("fetched_at")})
    )


def page_statuses(pages: DataFrame) -> DataFrame:
    """Return each page's parse status and its counts of short, broken and complete rows."""
    status = (
        when(col("html").isNull() | (col("html") == ""), "no_html")
        .when(~markup.has_path(col("html"), _LISTING_PATH[:1]), "no_table")
        .when(~markup.has_path(col("html"), _LISTING_PATH), "no_body")
        .when(size("rows") == 0, "no_rows")
        .otherwise("listing")
    )

    def count_rows(predicate: Callable[[Column], Column]) -> Column:
        return coalesce(array_size(F.filter("rows", predicate)), lit(0))

    report = with_pushdown_barrier(
        status.alias("status"),
        count_rows(lambda row: row["cells"] < _MIN_CELLS).alias("short_rows"),
        count_rows(lambda row: (row["cells"] >= _MIN_CELLS) & ~_is_complete(row)).alias(
            "broken_rows"
        ),
        count_rows(_is_complete).alias("complete_rows"),
    )
    return pages.withColumn("rows", _located_rows()).select("page_id", report)


def unreadable_numbers(pages: DataFrame) -> DataFrame:
    """Return the unparseable numeric fields of complete rows, along with their raw text."""
    cells = [
        struct(
            lit(name).alias("field"),
            col(name).alias("raw_text"),
            _parse_number(name).alias("number"),
        )
        for name in NUMBER_FIELDS
    ]
    return (
        pages.select("page_id", inline(_complete_rows()))
        .select("page_id", "row_no", "name", inline(array(*cells)))
        .filter(col("number").isNull())
        .select("page_id", "row_no", "field", lower("name").alias("symbol"), "raw_text")
    )
