"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_plan_operators

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest word mask twice row node group label count kept text_hash own_hash document spans score words size key "
    "payload position fingerprint start end ids trains original item_id shingles candidates certain rest"
).split()


def table(spark, columns, rows):
    """Build a DataFrame with the given columns, plus extra columns to expose name collisions."""
    schema = pa.schema(columns)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(3)


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}, rows
    )


def random_text(seed, count, syllables="ta ke mi no ru sha le vi on est".split()):
    """Generate a text of `count` random words with few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng.random(), 1) + "x"
    return " ".join(words)


def read_table_rows(data_dir, name):
    """Read a Parquet table into a dict of column lists, sorted by the first (ID) column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pydict()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def collect_sorted(df):
    """Collect a DataFrame's rows, sorted by the first column with nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0] or 0))


def assert_no_python_operators(*dfs):
    assert [
        name
        for df in dfs
        for name in get_plan_operators(df)
        if re.search("Python|Pandas|Arrow", name)
    ] == []
