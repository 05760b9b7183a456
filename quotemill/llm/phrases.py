"""Content-defined chunking, so that copies of a passage are segmented the same way regardless of their offset.

A window is any `window` consecutive bytes. Its anchor (minimizer) is the lowest-hashing substring of one third of
that length. A segment is a run of windows with equal anchors, and its fingerprint is the anchor's hash. Identical
windows therefore always belong to segments with the same fingerprint. A segment's phrase extends from its anchor
to the end of the next segment's anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from quotemill.llm.buffers import (
    byte_window_hashes,
    chunks,
    flatten_bytes,
    concat_ranges,
    find_true_runs,
)
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Hashing makes many passes over each chunk, so keep chunks small enough to fit in the CPU cache.
HASH_CHUNK_BYTES = 1 << 17
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def valid_window_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the windows over concatenated texts that do not cross a text boundary."""
    is_valid = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid[: max(len(is_valid) - window + 1, 0)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _segment_chunk(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(chunk["text"])
    anchor_bytes = -(-window // 3)
    hashes = byte_window_hashes(data, anchor_bytes)
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchors = (
        _sliding_minimum(indexed_hashes, window - anchor_bytes + 1) & _POSITION_MASK
    ).view(np.int64)
    fingerprints = hashes.take(anchors)
    start, end = find_true_runs(
        valid_window_mask(offsets, window),
        np.flatnonzero(fingerprints[1:] != fingerprints[:-1]) + 1,
    )
    row = np.searchsorted(offsets, start, side="right") - 1
    anchor_recurs = anchors[start] != anchors[end - 1]
    text_start = offsets[row]
    segment_end = end + window - 1
    anchors = anchors[start]
    phrase_start = np.where(start == text_start, text_start, anchors)
    phrase_end = np.where(
        segment_end == offsets[row + 1],
        segment_end,
        np.roll(anchors, -1) + anchor_bytes,
    )
    content = data.tobytes()
    symbols = [
        xxhash.xxh3_64_intdigest(content[a:b])
        for a, b in zip(phrase_start.tolist(), phrase_end.tolist())
    ]
    positions = {
        "start": start,
        "end": segment_end,
        "phrase_start": phrase_start,
        "phrase_end": phrase_end,
    }
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row),
            "text_hash": chunk["text_hash"].take(row),
            "fingerprint": fingerprints[start].view(np.int64),
            "symbol": np.array(symbols, np.uint64).view(np.int64),
            "anchors": 1 + anchor_recurs.astype(np.int32),
            "number": (np.arange(len(row)) - np.searchsorted(row, row)).astype(
                np.int32
            ),
            **{
                name: (position - text_start).astype(np.int32)
                for name, position in positions.items()
            },
        }
    )


def segment_texts(texts: DataFrame, window: int) -> DataFrame:
    """Split rows with `doc_id`, `text_hash` and `text` into segments. Texts shorter than `window` produce none.

    Each segment has a `fingerprint`, a byte range (`start`, `end`), a phrase range (`phrase_start`, `phrase_end`)
    and the phrase hash as `symbol`. `anchors` is 2 if the anchor repeats within the segment, as in periodic text,
    and 1 otherwise. `position` numbers the segments consecutively within an input `row`. Both `position` and `row`
    are non-deterministic, so checkpoint the result before reusing it.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.concat_batches(
                [
                    _segment_chunk(piece, window)
                    for piece in chunks([chunk], HASH_CHUNK_BYTES)
                ]
            )

    fields = "doc_id long, text_hash long, fingerprint long, symbol long, anchors int"
    segments = texts.mapInArrow(
        segment_batches,
        f"{fields}, number int, start int, end int, phrase_start int, phrase_end int",
    )
    numbered = segments.withColumn("position", monotonically_increasing_id())
    return numbered.withColumn("row", col("position") - col("number")).drop("number")
