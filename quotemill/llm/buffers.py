"""Views of Arrow text columns as flat numpy arrays, for vectorised processing inside tasks.

Ragged data is stored as a flat array with `offsets`: item i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

CHUNK_BYTES = 1 << 21


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that memory use scales with `chunk_bytes` and the longest single `text`."""
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        chunk_starts = np.flatnonzero(np.diff(row_offsets // chunk_bytes, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches. Yield each batch with its group offsets."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        key_values = np.stack([batch[key].to_numpy() for key in keys])
        offsets = np.append(
            0, np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0)) + 1
        )
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
        pending = batch.slice(offsets[-1])
    if pending:
        yield pending, np.array([0, len(pending)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `strings`, which must not contain nulls."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of `texts`, which must not contain nulls."""
    utf32 = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values that do not cross an offset."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the words and each text's offsets into them."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_true_runs(is_word_byte, offsets)
    return binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> 32
    return values


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Extend 64-bit sliding-window hashes from `current_width` items to `width` items by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _mix_bits(
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        )
        current_width += step
    return hashes


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of `width` bytes."""
    base_width = min(8, 1 << width.bit_length() - 1)
    windows = np.ndarray(
        max(len(data) - base_width + 1, 0), f"<u{base_width}", data, strides=1
    )
    return window_hashes(
        _mix_bits(_mix_bits(windows.astype(np.uint64))), width, base_width
    )
