"""Count keys, such as words or byte n-grams, across a corpus, and sum a lookup table's values over each text.

These tables grow with the corpus, so they are never collected in full. A bounded set of the most frequent keys is
broadcast and looked up inside the tasks. Only the remaining occurrences are joined with the table, and with all
frequent keys removed, that join has no hot keys. It is forced to be a sort-merge join: both sides are read from
compressed files, so their size estimates can suggest a broadcast even when the data is far too large for one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    length,
    log2,
    monotonically_increasing_id,
)

from quotemill.llm.buffers import chunks, list_array, segment_sums
from quotemill.llm.corpus import select_id_and_text, save_checkpoint
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Maps texts to a flat array of their keys and each text's offsets into it.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_LOCAL_KEYS = 1 << 18
_MAX_LOCAL_KEY_LENGTH = 64
_COMBINED_ROWS = 1 << 20


@dataclass(frozen=True)
class KeyTable:
    """A lookup table whose `rows` hold every `key` that `keys_of` finds in the corpus, its `uses` count and values."""

    keys_of: KeyExtractor
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        """The names of the value columns."""
        return [name for name in self.rows.columns if name not in ("key", "uses")]


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(counts)
        .group_by("key", use_threads=False)
        .aggregate([("uses", "sum"), ("n", "sum")])
    )
    return (
        sums.select(["key", "uses_sum", "n_sum"])
        .rename_columns(["key", "uses", "n"])
        .to_batches()
    )


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each `key` in the `text` column, across all rows (`uses`) and across rows where `trains` is true (`n`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in chunks(batches):
            if sum(map(len, pending)) > _COMBINED_ROWS:
                yield from _merge_counts(pending)
                pending = []
            for is_training in (True, False):
                keys, _ = extract_keys(
                    chunk["text"].filter(pc.equal(chunk["trains"], is_training))
                )
                distinct_keys, counts = keys.value_counts().flatten()
                pending.append(
                    pa.record_batch(
                        {
                            "key": distinct_keys,
                            "uses": counts,
                            "n": counts.to_numpy() * is_training,
                        }
                    )
                )
        if pending:
            yield from _merge_counts(pending)

    partial_counts = texts.select("text", "trains").mapInArrow(
        count_partition, f"key {key_type}, uses long, n long"
    )
    return save_checkpoint(
        partial_counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("n").alias("n")
        )
    )


def _collect_frequent_keys(df: DataFrame, max_keys: int) -> pa.Table:
    """Collect the rows for at most `max_keys` of the most frequent short keys, chosen from a histogram of `uses`."""
    short_keys = df.filter(length("key") <= _MAX_LOCAL_KEY_LENGTH)
    bucket = floor(4 * log2("uses"))
    histogram = sorted(short_keys.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= max_keys
    ]
    return (
        short_keys.filter(bucket.isin(top_buckets))
        .drop("uses")
        .toArrow()
        .combine_chunks()
    )


def sum_values(
    docs: DataFrame, tables: Sequence[KeyTable], max_local_keys: int = MAX_LOCAL_KEYS
) -> DataFrame:
    """Return each row's `doc_id` and every value column in `tables`, summed over all keys in the row's text."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        [_collect_frequent_keys(table.rows, max_local_keys) for table in tables]
    )
    lookups = [(table.keys_of, table.values) for table in tables]

    def look_up_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            columns = {"doc_id": chunk["doc_id"]}
            for i, ((extract_keys, value_columns), local_table) in enumerate(
                zip(lookups, broadcast_tables.value)
            ):
                keys, offsets = extract_keys(chunk["text"])
                indices = (
                    pc.index_in(keys, local_table["key"].combine_chunks())
                    .fill_null(len(local_table))
                    .to_numpy()
                )
                rare_positions = np.flatnonzero(indices == len(local_table))
                columns[f"rare_{i}"] = list_array(
                    keys.take(rare_positions), np.searchsorted(rare_positions, offsets)
                )
                columns |= {
                    name: segment_sums(
                        np.append(local_table[name], 0.0).take(indices), offsets
                    )
                    for name in value_columns
                }
            yield pa.record_batch(columns)

    fields = ["doc_id long"]
    for i, table in enumerate(tables):
        fields += [
            f"rare_{i} array<{dict(table.rows.dtypes)['key']}>",
            *(f"{v} double" for v in table.values),
        ]
    lookup_results = select_id_and_text(docs).mapInArrow(
        look_up_frequent_keys, ", ".join(fields)
    )
    partial_sums = save_checkpoint(
        lookup_results.withColumn("row", monotonically_increasing_id())
    )
    value_columns = [name for table in tables for name in table.values]
    parts = [partial_sums.select("row", "doc_id", *value_columns)]
    for i, table in enumerate(tables):
        rare_keys = partial_sums.select("row", explode(f"rare_{i}").alias("key"))
        parts.append(
            rare_keys.join(table.rows.hint("merge"), "key").select("row", *table.values)
        )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (
        combined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"), *(F.sum(v).alias(v) for v in value_columns)
        )
        .drop("row")
    )
