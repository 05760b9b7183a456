"""Column expressions for text spans, represented as arrays of structs with `start` and `end` code point offsets.

All operations are per row, so they need no shuffle, and run in roughly linear time even on text with many matches.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from quotemill.functions.binding import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array in O(log n) passes. `combine` must have 0 as its identity."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with a `value`. The pattern must not produce empty matches."""

    def build_spans(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `body(excerpt)`, where `excerpt(start, end)` slices the text without scanning from the beginning."""

    def apply_body(utf32_bytes: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), byte_slice), "UTF-32")

        return body(excerpt)

    return let(encode(text, "UTF-32"), apply_body)


def _previous_end(spans: Column, index: Column) -> Column:
    return coalesce(get(spans, index - 1)["end"], lit(0))


def resolve_overlaps(spans: Column) -> Column:
    """Return sorted, non-overlapping spans covering the same text. Earlier spans take priority, then longer ones."""

    def trim_overlaps(sorted_spans: Column) -> Column:
        max_previous_ends = prefix_scan(
            transform(sorted_spans, lambda _, i: _previous_end(sorted_spans, i)),
            greatest,
        )
        trimmed = zip_with(
            sorted_spans,
            max_previous_ends,
            lambda span, end: span.withField("start", greatest(span["start"], end)),
        )
        return F.filter(trimmed, lambda span: span["start"] < span["end"])

    keyed_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    return let(sort_array(keyed_spans)["span"], trim_overlaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Resolve overlaps, then replace each span in the text with `replacement(span)`."""

    def apply_replacements(
        sorted_spans: Column, excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        def build_fragment(span: Column, i: Column) -> Column:
            return concat(
                excerpt(_previous_end(sorted_spans, i), span["start"]),
                replacement(span),
            )

        tail = excerpt(element_at(sorted_spans, -1)["end"], length(text))
        return concat(array_join(transform(sorted_spans, build_fragment), ""), tail)

    replaced_text = let(
        resolve_overlaps(spans),
        lambda sorted_spans: with_excerpts(
            text, lambda excerpt: apply_replacements(sorted_spans, excerpt)
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
