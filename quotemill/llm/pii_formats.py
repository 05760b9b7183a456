"""PII formats: strict matching rules, permissive candidate patterns and feature extraction for the classifier."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    forall,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    transform,
    try_element_at,
    when,
)

KINDS = ("email", "ip", "card", "phone")


def _count_digits(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]+"), 0)


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the digits in a string, modulo 10. Valid card numbers yield 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        _extract_numbers(value),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


# The (pattern, validator) for each kind; validated matches are always treated as PII. Possessive quantifiers prevent
# backtracking and lookbehinds prevent starting mid-run, which makes the search linear without changing the matches.
STRICT_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _count_digits(value).between(16, 19)
        & (luhn_remainder(value) == 0),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_digits(value).between(8, 15),
    ),
}

_NAME = r"[\p{L}0-9_%+-]{1,64}+"
_AT = r"(?: ?(?:@|[\[({]at[\])}]) ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
# Permissive (kind, pattern) pairs for candidate generation. Matches from different patterns may overlap.
CANDIDATE_GENERATORS = (
    (
        "email",
        rf"(?i)(?<![\p{{L}}0-9_%+.-]){_NAME}(?:{_DOT}{_NAME}){{0,3}}{_AT}{_NAME}(?:{_DOT}{_NAME}){{1,4}}",
    ),
    (
        "ip",
        rf"(?i)[0-9](?<![0-9]{{2}})[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])",
    ),
    ("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}(?!\w)"),
    ("card", r"[0-9](?<![0-9]{2})[0-9]{12,18}(?![0-9])"),
    (
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ ./-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    (
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+?1[ .-])?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    ("phone", r"(?=[+(0-9])(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
)

CONTEXT_CHARACTERS = 24
_VALUE_PATTERNS = (
    r"^\+",
    r"^0",
    r"^[3-6]",
    r"\([0-9]+\)",
    r"(?i)@|[\[({](?:at|dot|\.)[\])}]",
    r"(?i) dot ",
    r"(?i)[^\p{L}](?:com|org|net|edu|gov|io|uk|de|fr|es)$",
    "::",
    r"(?i)^(?:[0-9a-f]{1,2}:)+[0-9a-f]{2}$",
    r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})\b",
    " ",
    "-",
    r"\.",
    "/",
)
# Keywords for each PII kind, keywords for non-PII numbers, and characters suggesting the match continues a token.
_LEFT_CONTEXT_PATTERNS = (
    r"(?i)mail|contact|write|reach|courriel|correo",
    r"(?i)\bip\b|ipv6|host|server|client|address",
    r"(?i)card|visa|amex|paid|karte|carte|tarjeta",
    r"(?i)phone|\bt[eé]l|call|fax|mobil|cell",
    r"(?i)order|invoice|isbn|serial|track|version|build|\bref|\bid\b|\bsku|total|part",
    r"[\p{L}#$€£=_/]\z|[0-9][.,-]\z",
    r"[0-9] \z",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^(?:[\p{L}_/%]|[.,:-][0-9])",
    r"^ [0-9]",
    r"(?i)^ (?:usd|eur|bytes|people|units|km|ms)\b",
)


def extract_features(
    generator: Column, value: Column, left_context: Column, right_context: Column
) -> Column:
    """Return an array of small integer features describing a candidate's format and surrounding context."""
    lengths = transform(_extract_numbers(value), lambda number: length(number))
    digit_group_stats = [
        size(lengths),
        array_max(lengths),
        get(lengths, 0),
        try_element_at(lengths, lit(-1)),
    ]
    checks = [
        (value, _VALUE_PATTERNS),
        (left_context, _LEFT_CONTEXT_PATTERNS),
        (right_context, _RIGHT_CONTEXT_PATTERNS),
    ]
    flags = [
        luhn_remainder(value) == 0,
        _has_valid_octets(value),
        *(text.rlike(pattern) for text, patterns in checks for pattern in patterns),
    ]
    numeric_features = [
        generator,
        length(value),
        _count_digits(value),
        *(coalesce(stat, lit(0)) for stat in digit_group_stats),
    ]
    return array(*numeric_features, *(flag.cast("int") for flag in flags))
