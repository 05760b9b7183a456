"""Exact substring deduplication: remove every repeated passage from a corpus using a distributed suffix array.

A byte-level suffix array would shuffle about 100 times the corpus size, so this one is built over phrases of
roughly a third of the minimum match length (see `phrases`).

1. Filter out segments with a unique fingerprint, since they cannot contain a duplicate passage.
2. Sort the suffixes of the remaining phrase sequences with DC3. When adjacent suffixes share a long enough
   prefix, remove it from both.
3. Run an exact check, because duplicates rarely align with phrase boundaries. Segments not fully covered by the
   removed spans are compared, window by window, with all segments that have the same fingerprint.

Phrases and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    get,
    inline,
    lead,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from quotemill.llm.bloom import bloom_filter_join
from quotemill.llm.buffers import (
    binary_array,
    byte_window_hashes,
    chunks,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    find_true_runs,
    rebatch_by_group,
)
from quotemill.llm.corpus import (
    DOCUMENT_KEY,
    select_id_and_text,
    checkpoint_and_clean_up,
    save_checkpoint,
    text_hash,
)
from quotemill.llm.phrases import HASH_CHUNK_BYTES, segment_texts, valid_window_mask
from quotemill.llm.suffix_array import find_longest_repeats
from quotemill.operators.joins import skew_join
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

PART_BYTES = 1 << 16


def _find_candidate_segments(
    texts: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Return segments that may contain a duplicate window, with a `sequence` id and the fingerprint's salt count (`parts`)."""
    segments = save_checkpoint(segment_texts(texts, window))
    duplicate_fingerprints = (
        segments.groupBy("fingerprint")
        .agg(
            F.sum("anchors").alias("anchors"),
            F.sum(col("end") - col("start")).alias("bytes"),
        )
        .where("anchors > 1")
        .select("fingerprint", ceil(col("bytes") / part_bytes).alias("parts"))
    )
    sequence_id = col("position") - row_number().over(
        Window.partitionBy("row").orderBy("position")
    )
    return skew_join(
        segments.drop("anchors"),
        save_checkpoint(duplicate_fingerprints),
        ["fingerprint"],
    ).withColumn("sequence", sequence_id)


def _with_repeats(candidates: DataFrame, window: int, depth: int) -> DataFrame:
    """Add the `repeat_end` and `settled` columns.

    `repeat_end` is the end offset of a duplicate of at least `window` bytes that starts at the phrase, if any.
    `settled` is true when such duplicates cover the entire segment.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    match_end = get(
        array(*(lead("phrase_end", i).over(sequence_window) for i in range(depth))),
        col("repeated") - 1,
    )
    matched = candidates.join(
        find_longest_repeats(candidates, depth), "position", "left"
    ).withColumn("last", match_end)
    with_repeat_end = matched.withColumn(
        "repeat_end", when(col("last") - col("phrase_start") >= window, col("last"))
    )
    max_previous_end = F.max("repeat_end").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = col("repeat_end").isNotNull() & ~(
        col("phrase_start") <= max_previous_end
    ).eqNullSafe(True)
    running_window = sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    is_covered = (F.max("opening").over(running_window) <= col("start")) & (
        col("end") <= F.max("repeat_end").over(running_window)
    )
    return (
        with_repeat_end.withColumn("opening", when(is_run_start, col("phrase_start")))
        .withColumn("settled", is_covered.eqNullSafe(True))
        .select(
            *DOCUMENT_KEY,
            "fingerprint",
            "parts",
            "start",
            "end",
            "phrase_start",
            "repeat_end",
            "settled",
        )
    )


def _compare_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of windows duplicated within this batch, with a null `window_hash`.

    A fingerprint salted into several parts may have segments in other batches, so each of its distinct windows is
    also emitted with its hash for comparison across parts.
    """
    data, offsets = flatten_bytes(batch["text"])
    mask = valid_window_mask(offsets, window)
    positions = np.flatnonzero(mask)
    hash_codes, unique_hashes = pd.factorize(
        byte_window_hashes(data, window)[positions]
    )
    mask[positions] = np.bincount(hash_codes)[hash_codes] > 1
    starts, ends = find_true_runs(mask, np.zeros(0, int))
    hash_positions = np.empty(len(unique_hashes), np.int64)
    hash_positions[hash_codes] = positions
    is_salted = np.repeat(batch["parts"].to_numpy() > 1, np.diff(offsets))[
        hash_positions
    ]
    window_hash = pa.concat_arrays(
        [
            pa.nulls(len(starts), pa.int64()),
            pa.array(unique_hashes[is_salted].view(np.int64)),
        ]
    )
    starts = np.append(starts, hash_positions[is_salted])
    last_starts = np.append(ends - 1, hash_positions[is_salted])
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    shift = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
    keys = {
        name: batch[name].take(row_indices) for name in (*DOCUMENT_KEY, "fingerprint")
    }
    return pa.record_batch(
        {
            **keys,
            "window_hash": window_hash,
            "start": starts + shift,
            "end": last_starts + window + shift,
        }
    )


def _find_exact_repeat_spans(
    texts: DataFrame, matched: DataFrame, window: int
) -> DataFrame:
    """Return all duplicate window spans for fingerprints with a segment not fully covered by phrase-level matches."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(
            chunks(batches, 2 * HASH_CHUNK_BYTES), "fingerprint", "part"
        ):
            yield _compare_windows(batch, window)

    unresolved_fingerprints = (
        matched.where("not settled").select("fingerprint").distinct()
    )
    segment_set = collect_set(struct("fingerprint", "parts", "start", "end")).alias(
        "wanted"
    )
    segments_by_doc = (
        skew_join(matched, unresolved_fingerprints, ["fingerprint"])
        .groupBy(*DOCUMENT_KEY)
        .agg(segment_set)
    )
    segment_bytes = substring("text", col("start") + 1, col("end") - col("start"))
    salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), col("parts"))
    window_spans = save_checkpoint(
        bloom_filter_join(
            texts.withColumn("text", col("text").cast("binary")),
            save_checkpoint(segments_by_doc),
            DOCUMENT_KEY,
        )
        .select(*DOCUMENT_KEY, "text", inline("wanted"))
        .select(
            *DOCUMENT_KEY,
            "fingerprint",
            "parts",
            "start",
            salt.alias("part"),
            segment_bytes.alias("text"),
        )
        .repartition("fingerprint", "part")
        .sortWithinPartitions("fingerprint", "part")
        .mapInArrow(
            compare_partition,
            "doc_id long, text_hash long, fingerprint long, window_hash long, start long, end long",
        )
    )
    salted_windows = window_spans.where("window_hash is not null")
    join_keys = ["fingerprint", "window_hash"]
    cross_part_duplicates = skew_join(
        salted_windows,
        salted_windows.groupBy(*join_keys).count().where("count > 1"),
        join_keys,
    )
    return (
        window_spans.where("window_hash is null")
        .union(cross_part_duplicates.drop("count"))
        .drop(*join_keys)
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, depth: int, part_bytes: int
) -> DataFrame:
    """Return the documents that contain duplicate substrings, with their possibly overlapping `spans`."""
    spark = texts.sparkSession
    find_candidates = partial(_find_candidate_segments, texts, window, part_bytes)
    matched = checkpoint_and_clean_up(
        spark,
        lambda: _with_repeats(
            checkpoint_and_clean_up(spark, find_candidates), window, depth
        ),
    )
    phrase_spans = matched.where("repeat_end is not null").select(
        *DOCUMENT_KEY, "phrase_start", "repeat_end"
    )
    spans = _find_exact_repeat_spans(texts, matched, window).union(phrase_spans)
    return spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        doc_starts = np.repeat(
            offsets[:-1], chunk["spans"].value_lengths().fill_null(0)
        )
        removal_mask = np.zeros(len(data), bool)
        for start, end in zip(
            *(
                (doc_starts + positions).tolist()
                for positions in chunk["spans"].flatten().flatten()
            )
        ):
            removal_mask[start:end] = True
        starts, ends = find_true_runs(removal_mask, offsets)
        list_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        remaining_bytes = binary_array(
            data[~removal_mask],
            offsets - lengths_to_offsets(ends - starts)[list_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(spans, list_offsets),
                "kept": remaining_bytes,
            }
        )


def remove_repeats(
    docs: DataFrame,
    least_bytes: int = 200,
    depth: int = 9,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove every substring of at least `least_bytes` bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans of the UTF-8 text, and the `kept` bytes, which may be
    cut mid-character. All occurrences are removed, including overlapping ones and those in duplicate rows.
    Matches never cross document boundaries, so nothing is removed from null, empty or short texts.

    Suffixes are sorted by their first `depth` phrases, and the segments of a frequent fingerprint are salted into
    parts of about `part_bytes` bytes. Both parameters only tune performance and do not affect the result.
    """
    if least_bytes < 2:
        raise ValueError("least_bytes must be at least 2")
    texts = select_id_and_text(docs, text_hash())
    spans = checkpoint_and_clean_up(
        docs.sparkSession,
        partial(_find_repeated_spans, texts, least_bytes, depth, part_bytes),
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return bloom_filter_join(texts, spans, DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans, schema
    )
