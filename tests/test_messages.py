"""Tests for decoding individual payloads. The malformed payloads are synthetic."""

import json
import math
import random
from datetime import datetime

from pyspark.sql.functions import col

from quotemill.functions.time import timestamp_literal
from quotemill.operators.messages import (
    QUOTE_FIELDS,
    decode_quotes,
    encode_quotes,
    profile_payload_fields,
    timestamps_to_utc,
)
from quotemill.sources.datasets import QUOTE_MESSAGES
from tests.support import assert_same_rows, timestamp_at, create_df, collect_rows


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        QUOTE_MESSAGES,
        [
            (message_id, timestamp_at(0), text.encode())
            for message_id, text in enumerate(payloads)
        ],
    )


def assert_decodes(spark, field, cases):
    result = decode_quotes(create_messages_df(spark, cases)).select(
        col("payload").cast("string"), field
    )
    assert_same_rows(result, list(cases.items()))


def test_payload_must_be_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"a": 2, "a": 3}]}\n',
        '{"a": "\\\\"}',
        '{"a": "\\"}"}',
        '{"closed": false}',
    ]
    invalid = [
        "",
        "{",
        "{}}",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        "[{}]",
        '"{}"',
        "null",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid += [
        "{a: 1}",
        "}",
        " }",
        "null}",
        '{"price": 1} {"price": 2}',
        '{"symbol": "\\q"}',
        '{"symbol": "}',
    ]
    invalid += [
        '{"a": 01}',
        '{"a": "\\q"}',
        '{"a": "\n"}',
        '{}],"closed":true}',
        '{}],"more":[',
        '{"a": 1} // note',
    ]
    assert_decodes(
        spark,
        "is_object",
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_numeric_field_accepts_only_json_numbers(spark):
    numbers = {
        "0": 0.0,
        "-1.5e-7": -1.5e-7,
        "NaN": math.nan,
        "1e999": math.inf,
        "1" + "0" * 30: 1e30,
    }
    non_numbers = [
        '"12.5"',
        '"NaN"',
        '"Infinity"',
        "true",
        "null",
        "[1]",
        '{"price": 1}',
        '""',
    ]
    cases = {
        f'{{"price": {text}}}': value
        for text, value in {**numbers, **dict.fromkeys(non_numbers)}.items()
    }
    assert_decodes(spark, "price", cases)


def test_keys_match_exactly_and_duplicates_use_last_value(spark):
    cases = {
        '{"Price": 1}': None,
        '{" price": 1}': None,
        '{"pr\\u0069ce": 1}': 1.0,
        '{"price": 1, "price": 2}': 2.0,
        '{"price": 1, "price": "2"}': None,
        '{"price": 1, "source": {"price": 2}, "volume": "x"}': 1.0,
    }
    assert_decodes(spark, "price", cases)


def generate_malformed_payloads(count):
    rng = random.Random(11)
    values = [
        "1",
        "-2.5e3",
        "NaN",
        '"NaN"',
        '"3"',
        "null",
        "true",
        '{"price": 4}',
        "[5]",
        '"}"',
        '"\\\\"',
        '"\\""',
    ]
    for _ in range(count):
        keys = rng.choices(["price", "volume", "other"], k=rng.randint(0, 3))
        text = "{" + ", ".join(f'"{key}": {rng.choice(values)}' for key in keys) + "}"
        offset = rng.randint(0, len(text))
        yield rng.choice(
            [
                text,
                text[:offset]
                + rng.choice(["", *'{}[]",:\\ \t0e'])
                + text[offset + rng.randint(0, 1) :],
            ]
        )


def parse_with_python(text):
    try:
        value = json.loads(text, parse_int=float)
    except ValueError:
        return False, None
    if not isinstance(value, dict):
        return False, None
    return True, value["price"] if isinstance(value.get("price"), float) else None


def test_decoding_fuzzed_payloads_matches_python_parser(spark):
    payloads = sorted(set(generate_malformed_payloads(20_000)))
    result = decode_quotes(create_messages_df(spark, payloads)).select(
        col("payload").cast("string"), "is_object", "price"
    )
    assert_same_rows(result, [(text, *parse_with_python(text)) for text in payloads])


def test_market_cap_accepts_both_key_aliases(spark):
    cases = {
        '{"Capitalisation boursi\\u00e8re": 2}': 2.0,
        '{"capitalisation_boursiere": 1, "Capitalisation boursière": 2}': 1.0,
        '{"capitalisation_boursiere": "1", "Capitalisation boursière": 2}': 2.0,
    }
    assert_decodes(spark, "market_cap", cases)


def test_timestamp_must_be_valid_and_match_exact_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-01 00:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        " 2024-01-01 00:00:00",
    ]
    cases = {
        json.dumps({"timestamp": text}): value
        for text, value in {**valid, **dict.fromkeys(invalid)}.items()
    }
    assert_decodes(spark, "ts", cases)


def test_utc_conversion_handles_dst_gap_and_overlap(spark):
    payloads = [
        json.dumps({"timestamp": text})
        for text in ("2024-03-31 02:30:00", "2023-10-29 02:30:00")
    ]
    expected = [
        (0, "2024-03-31 01:30:00", 1711848600),
        (1, "2023-10-29 00:30:00", 1698539400),
    ]
    assert_same_rows(
        timestamps_to_utc(create_messages_df(spark, payloads), "Europe/Paris"), expected
    )


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    profile_df = profile_payload_fields(
        create_messages_df(
            spark,
            ['{"price": 1, "": [], "price": "1", "a\\"b": {"x": 1, "x": 2}, "n": NaN}'],
        )
    )
    expected = [
        ("price", "string", True),
        ("", "array", False),
        ('a"b', "object", False),
        ("n", "number", False),
    ]
    assert_same_rows(profile_df.select("field", "json_type", "known"), expected)


def test_encode_decode_round_trip_is_lossless(spark):
    texts = [
        '"',
        "\\",
        '\\"',
        'a":"NaN"',
        "NaN",
        " ",
        "",
        "line\nbreak\r",
        "\U0001f4b0",
        "\\u0022",
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -math.inf, 2e23, None]
    quotes = [(text.lower(), text, *numbers, timestamp_at(0)) for text in texts]
    schema = ", ".join(
        f"{name} {'string' if name in ('symbol', 'logo') else 'double'}"
        for name in QUOTE_FIELDS[:-1]
    )
    quotes_df = spark.createDataFrame(
        [quote[:-1] for quote in quotes], schema
    ).withColumn("ts", timestamp_literal(timestamp_at(0)))
    encoded_df = encode_quotes(quotes_df).select(
        col("value").cast("binary").alias("payload")
    )
    assert collect_rows(decode_quotes(encoded_df).select(*QUOTE_FIELDS)) == quotes
