"""Helpers for building small inputs and comparing results."""

import io
import json
import math
import re
import uuid
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quotemill.sources.datasets import DATASETS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": _TIMESTAMP_TYPE,
    "struct<start_ts: timestamp, end_ts: timestamp>": pa.struct(
        [("start_ts", _TIMESTAMP_TYPE), ("end_ts", _TIMESTAMP_TYPE)]
    ),
}
EPOCH = datetime(1970, 1, 1)
# Midnight on a Thursday, which aligns with a window start for every fixed timeframe.
START = datetime(2024, 3, 14)


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def floor_timestamp(ts, seconds):
    return ts - (ts - EPOCH) % timedelta(seconds=seconds)


def create_arrow_table(dataset, rows):
    """Build an Arrow table from tuples in the dataset's column order. Naive timestamps are treated as UTC."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in dataset.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(dataset.columns, row)) for row in rows], schema
    )


def create_df(spark, dataset, rows):
    return spark.createDataFrame(create_arrow_table(dataset, rows))


def append_parquet_file(directory, dataset, rows):
    """Atomically add one Parquet file to a directory and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(dataset, rows), directory / f"_{name}")
    (directory / f"_{name}").rename(directory / name)
    return str(directory)


def payload(symbol, ts, price, **extra_fields):
    return json.dumps(
        {
            "symbol": symbol,
            "price": price,
            "timestamp": f"{ts:%Y-%m-%d %H:%M:%S}",
            **extra_fields,
        }
    ).encode()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, converting timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def read_dataset_rows(data_dir, dataset):
    return collect_rows(
        pq.read_table(dataset.path(data_dir), columns=list(dataset.columns))
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            connection.register(dataset.name, pq.read_table(dataset.path(data_dir)))
        return pa.table(connection.sql(sql))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(v) else float(f"{v:.7g}")
        for v in row
        if isinstance(v, float)
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(r if isinstance(r, list) else collect_rows(r), key=_sort_key)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
