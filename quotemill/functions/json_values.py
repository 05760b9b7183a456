"""Strict parsing of JSON objects with `from_json`.

On its own, `from_json` ignores text after the first value, coerces the string "NaN" to a number, and keeps
an earlier value of a duplicate key if the last has a different type. The few payloads that may be affected
are parsed a second time, with every value read as a string and cast afterwards. To distinguish
"12.5" from 12.5 in that pass, strings and keys are prefixed with a space before parsing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    octet_length,
    replace,
    reverse,
    struct,
    substr,
    substring_index,
    transform_keys,
    try_element_at,
    try_validate_utf8,
    when,
    zeroifnull,
)

from quotemill.functions.arrays import array_distinct_by
from quotemill.functions.binding import let

_STRING_MARKER = " "
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a payload into a struct of `string` or `double` fields; null unless it is exactly one complete object."""
    text = _as_utf8(payload)
    schema = ", ".join(f"`{key}` {dtype}" for key, dtype in field_types.items())
    ends_at_first_brace = octet_length(
        substring_index(payload.cast("string"), "}", 1)
    ) + 1 == length(payload)

    def cast_fields(members: Column) -> Column:
        converters = {"string": _as_string, "double": _as_number}
        fields = [
            converters[dtype](try_element_at(members, lit(key))).alias(key)
            for key, dtype in field_types.items()
        ]
        return when(members.isNotNull(), struct(*fields))

    def reparse_if_needed(parsed: Column) -> Column:
        finite_checks = [
            zeroifnull(F.abs(parsed[key])) < math.inf
            for key, dtype in field_types.items()
            if dtype == "double"
        ]
        use_fast_path = reduce(
            and_,
            finite_checks,
            parsed.isNotNull() & parsed["corrupt"].isNull() & ends_at_first_brace,
        )
        return when(use_fast_path, parsed.dropFields("corrupt")).otherwise(
            let(parse_json_members(payload), cast_fields)
        )

    return let(
        from_json(text, f"{schema}, corrupt string", _JSON_OPTIONS), reparse_if_needed
    )


def parse_json_members(payload: Column) -> Column:
    """Map each top-level key to its last value, for `json_type_of`; null unless the payload is one complete object.

    The payload is wrapped in an array with a trailing sentinel, which comes second only after exactly one value.
    """
    wrapped = concat(
        lit('{"values":['), _mark_strings(_as_utf8(payload)), lit(',{"end":""}]}')
    )

    def extract_members(parsed: Column) -> Column:
        is_complete = parsed["corrupt"].isNull() & map_contains_key(
            get(parsed["values"], 1), "end"
        )
        entries = array_distinct_by(
            reverse(map_entries(parsed["values"][0])), lambda entry: entry["key"]
        )
        return when(
            is_complete,
            transform_keys(map_from_entries(entries), lambda key, _: _as_string(key)),
        )

    return let(
        from_json(
            wrapped,
            "`values` array<map<string, string>>, corrupt string",
            _JSON_OPTIONS,
        ),
        extract_members,
    )


def json_type_of(value: Column) -> Column:
    """Return the JSON type of a `parse_json_members` value: string, number, boolean, null, array or object."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _as_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))


def _mark_strings(text: Column) -> Column:
    """Insert a space after every unescaped quote. This prefixes each string and is harmless after a closing quote."""
    for old, new in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', '"' + _STRING_MARKER),
    ):
        text = replace(text, lit(old), lit(new))
    return text


def _as_string(value: Column) -> Column:
    """Strip the marker from a JSON string. Other values are returned as raw text, matching `from_json`."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2))).otherwise(
        value
    )


def _as_number(value: Column) -> Column:
    """Cast a JSON number to double; null for any other value. Spark returns an unquoted NaN wrapped in quotes."""
    return when(
        ~value.startswith(_STRING_MARKER), btrim(value, lit('"')).try_cast("double")
    )
