"""HTML element and text extraction using only Spark's string functions.

Every pattern scans the markup token by token, so nothing inside an attribute value, a comment or
a script is mistaken for a tag. None of them backtracks, so matching time is linear in the page size.
An element is represented as its start tag followed by its content.
"""

from __future__ import annotations

import html
import json
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    element_at,
    expr,
    from_json,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from quotemill.functions.binding import let

# An attribute value: double-quoted, single-quoted or unquoted.
_ATTRIBUTE_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
# The rest of a tag after its name: the attributes and, unless the page is truncated, the closing bracket.
_TAG_REST = rf"(?>>|[^>=]*(?:=\s*{_ATTRIBUTE_VALUE}[^>=]*)*+>?)"
# Tag name boundary; prevents `a` from matching `abbr`.
_NAME_END = r"(?![^\s/>])"
# Match scripts, styles and comments as single tokens so that their content is skipped.
_RAW_TEXT = "|".join(
    rf"{name}{_NAME_END}.*?(?:</{name}\s*>|\z)" for name in ("script", "style")
)
_COMMENT = r"!--.*?(?:-->|\z)|[!?][^>]*>?"
# A single non-text token. A `<` that starts none of these, as in "<0.01%", is text.
_NON_TEXT_MARKUP = rf"<(?>/[a-z]{_TAG_REST}|{_RAW_TEXT}|[a-z]{_TAG_REST}|{_COMMENT})"
# Capture a start tag's `src` value by skipping the preceding attributes, including `data-src`.
_OTHER_ATTRIBUTE = rf"(?!src\s*+=)[^>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_SRC_ATTRIBUTE = rf"(?is)\A<[^\s/>]++(?:[\s/]++|{_OTHER_ATTRIBUTE})*+src\s*+=\s*+({_ATTRIBUTE_VALUE})"
_OUTER_WHITESPACE = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"

_NAMES_WITHOUT_SEMICOLON = "|".join(
    sorted((name for name in html5 if ";" not in name), key=len, reverse=True)
)
_NAMED_ENTITIES = json.dumps(html5, ensure_ascii=False, separators=(",", ":"))
# HTML decodes code points 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = "".join(
    html.unescape(f"&#{code};") for code in range(128, 160)
)


def _start_tag_pattern(tag: str) -> str:
    return f"<{tag}{_NAME_END}{_TAG_REST}"


def _until_tag_pattern(*tags: str) -> str:
    """Build a regex that matches up to the next occurrence of any of `tags`, or to the end of the input."""
    # Java matches `(?>[^<]*)` much faster than the equivalent `[^<]*+`.
    return f"(?>[^<]*(?:(?!<(?:{'|'.join(tags)}){_NAME_END})(?:{_NON_TEXT_MARKUP}|<)[^<]*)*+)"


def _path_pattern(path: Sequence[str]) -> str:
    """Build a regex that matches through the start tags of `path`, provided no ancestor closes in between."""
    end_tags = [f"/{tag}" for tag in path]
    return "".join(
        _until_tag_pattern(tag, *end_tags[:depth]) + _start_tag_pattern(tag)
        for depth, tag in enumerate(path)
    )


def has_path(markup: Column, path: Sequence[str]) -> Column:
    """Check whether the first element for each tag in `path` contains the next. Tags must not nest in themselves."""
    return markup.rlike(rf"(?is)\A{_path_pattern(path)}")


def find_all(markup: Column, tag: str, inside: Sequence[str] = ()) -> Column:
    """Extract the contents of all `tag` elements, such as rows, under the path `inside`. The tag must not nest."""
    end_tags = [f"/{ancestor}" for ancestor in inside]
    # The first match descends to `inside`. Each subsequent match resumes where the previous one ended.
    anchor = rf"(?:\A{_path_pattern(inside)}|\G(?!\A))"
    pattern = rf"(?is){anchor}{_until_tag_pattern(tag, *end_tags)}{_start_tag_pattern(tag)}({_until_tag_pattern(f'/?{tag}', *end_tags)})"
    return regexp_extract_all(markup, lit(pattern), 1)


def find_fast(markup: Column, path: Sequence[str], nth: int = 1) -> Column:
    """Return the same element as `find` using a single regex, or an empty string if the markup is too complex."""
    *ancestors, tag = path
    until_next = _until_tag_pattern(tag, *[f"/{ancestor}" for ancestor in ancestors])
    flat_content = _until_tag_pattern(f"/?{tag}")
    content = rf"{flat_content}(?:{_start_tag_pattern(tag)}{flat_content}{_start_tag_pattern(f'/{tag}')}{flat_content})*+(?!<{tag})"
    skipped = (until_next + _start_tag_pattern(tag)) * (nth - 1)
    return regexp_extract(
        markup,
        rf"(?is)\A{_path_pattern(ancestors)}{skipped}{until_next}({_start_tag_pattern(tag)}{content})",
        1,
    )


def find(markup: Column, path: Column, nth: Column) -> Column:
    """Return the element at `path`, following the first matching descendant at each level; null if not found.

    The last level uses the `nth` match. An element ends at its matching end tag, regardless of nesting depth.
    """

    def parse_token(token: Column) -> Column:
        return struct(
            token.alias("text"),
            lower(regexp_extract(token, r"\A<(/?[^\s/>]+)", 1)).alias("name"),
        )

    def slice_element(tokens: Column, level: Column) -> Column:
        """Slice out the target element: `length` tokens starting at `first`, ending when `depth` returns to 0."""
        tag = element_at(path, level)
        occurrence = when(level == size(path), nth).otherwise(1)

        def update_state(state: Column, token_name: Column) -> Column:
            start_count = state["starts"] + (token_name == tag).cast("int")
            is_inside = (start_count >= occurrence) & (
                (state["length"] == 0) | (state["depth"] > 0)
            )
            depth_delta = (token_name == tag).cast("int") - (
                token_name == concat(lit("/"), tag)
            ).cast("int")
            return struct(
                start_count.alias("starts"),
                (state["first"] + (start_count < occurrence).cast("int")).alias(
                    "first"
                ),
                (state["length"] + is_inside.cast("int")).alias("length"),
                (state["depth"] + when(is_inside, depth_delta).otherwise(0)).alias(
                    "depth"
                ),
            )

        initial_state = expr("struct(0 AS starts, 1 AS first, 0 AS length, 0 AS depth)")
        return aggregate(
            tokens["name"],
            initial_state,
            update_state,
            lambda state: F.slice(tokens, state["first"], state["length"]),
        )

    tokens = transform(
        regexp_extract_all(markup, lit(f"(?is)[^<]++|{_NON_TEXT_MARKUP}|<"), 0),
        parse_token,
    )
    levels = sequence(lit(1), size(path))
    return aggregate(
        levels,
        tokens,
        slice_element,
        lambda matched: when(size(matched) > 0, array_join(matched["text"], "")),
    )


def written_text(element: Column) -> Column:
    """Extract an element's text content without decoding entities."""
    return regexp_replace(element, f"(?is){_NON_TEXT_MARKUP}", "")


def written_source(element: Column) -> Column:
    """Extract an element's `src` attribute without decoding entities; null if it is missing."""
    value = get(regexp_extract_all(element, lit(_SRC_ATTRIBUTE), 1), 0)
    return regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities. `text` is referenced several times, so pass a bound variable."""
    entity_map = from_json(lit(_NAMED_ENTITIES), "map<string,string>")
    patterns = (
        r"#(?:[0-9]++|[xX]\p{XDigit}++);?+|\p{Alnum}++;",
        _NAMES_WITHOUT_SEMICOLON,
    )

    def decode_segment(segment: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            character = when(entity.startswith("#"), _decode_numeric_entity(entity))
            character = character.when(entity != "", try_element_at(entity_map, entity))
            return concat(character, substr(segment, length(entity) + 2))

        candidates = transform(
            array(*[regexp_extract(segment, rf"\A&({p})", 1) for p in patterns]),
            replace_entity,
        )
        return coalesce(get(array_compact(candidates), 0), segment)

    return when(
        text.contains("&"),
        array_join(transform(split(text, "(?=&)"), decode_segment), ""),
    ).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, r"\A#[xX]?0*+(\p{XDigit}{1,7}+);?\z", 1)
    code_point = (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    return let(
        code_point,
        lambda code: when(
            code.isNull() | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF), "�"
        )
        .when(
            code.between(128, 159),
            substr(lit(_WINDOWS_1252_CHARACTERS), code - 127, lit(1)),
        )
        .otherwise(
            decode(unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32")
        ),
    )
