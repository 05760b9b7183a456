"""Speculative byte-level BPE encoding, and the corresponding decoding.

A token sequence is a word's BPE encoding if and only if each adjacent pair is the encoding of its own bytes.
Greedy longest match therefore proposes tokens for all distinct words in a chunk, one vectorised check validates
every adjacent pair, and only the words that fail fall back to step-by-step merging. There is no shuffle; the
vocabulary, whose size is fixed by its file, is shipped with the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from quotemill.llm.buffers import (
    binary_array,
    chunks,
    flatten_bytes,
    flatten_code_points,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from quotemill.llm.corpus import select_id_and_text
from quotemill.llm.vocabulary import Vocabulary
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Byte-level tokenizers split text into runs of whitespace, letters, numbers and other characters,
# and treat these contraction suffixes, with their apostrophe, as separate words.
_WORD_CLASSES = (r"\p{White_Space}", r"\p{L}", r"\p{N}")
_WHITE_SPACE = 1
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
# Long words are split into pieces for vectorised matching. This is safe because all proposed tokens are validated.
_PIECE_BYTES = 256
# Encoding needs about 50 times the chunk size in memory.
_CHUNK_BYTES = 1 << 19
# Vectorised merging takes one pass per byte of the longest word, so longer words are merged individually with a heap.
_SHORT_WORD_BYTES = 32


@cache
def word_classes() -> np.ndarray:
    """Build a lookup table from code point to 1-based character class id, with 0 for all other characters.

    What counts as a letter depends on the Unicode version, so this uses the library that defines the file format.
    """
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.zeros(0x110000, np.uint8)
    for class_id, pattern in enumerate(_WORD_CLASSES, 1):
        splitter = pre_tokenizers.Split(Regex(f"{pattern}+"), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(characters):
            classes[code_points[start:end]] = class_id
    return classes


def word_start_mask(
    code_points: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, plus the end position. Segments between `boundaries` are split independently."""
    is_boundary = np.zeros(len(code_points) + 3, bool)
    is_boundary[boundaries] = True
    is_whitespace = classes == _WHITE_SPACE
    is_start = is_boundary[:-2].copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-3]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


class _Encoder:
    """Splits a chunk's texts into words and special tokens, and encodes each distinct one once."""

    def __init__(
        self, vocabulary: Vocabulary, classes: np.ndarray, match_special: bool
    ):
        self._vocabulary = vocabulary
        self._classes = classes
        self._special = (
            sorted(vocabulary.special, key=len, reverse=True) if match_special else []
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        code_points, _ = flatten_code_points(texts)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        special_starts, special_ends, special_ids = self._find_special(
            data.tobytes(), offsets
        )
        special_char_starts, special_char_ends = np.searchsorted(
            char_offsets, [special_starts, special_ends]
        )
        boundaries = np.concatenate(
            [
                np.searchsorted(char_offsets, offsets),
                special_char_starts,
                special_char_ends,
            ]
        )
        is_start = word_start_mask(code_points, self._classes[code_points], boundaries)
        is_start[
            concat_ranges(
                special_char_starts + 1, special_char_ends - special_char_starts - 1
            )
        ] = False
        word_offsets = char_offsets[is_start]
        words = binary_array(data, word_offsets).dictionary_encode()
        indices = words.indices.to_numpy().copy()
        indices[np.searchsorted(word_offsets, special_starts)] = len(
            words.dictionary
        ) + np.arange(len(special_ids))
        special_tokens = list_array(
            special_ids.astype(np.int32), np.arange(len(special_ids) + 1)
        )
        encoded = pa.concat_arrays(
            [_encode_words(self._vocabulary, words.dictionary), special_tokens]
        ).take(indices)
        return list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _find_special(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and ids of the special tokens in `data`."""
        matches = []
        if alternatives := [
            re.escape(token) for token in self._special if token in data
        ]:
            pattern = re.compile(b"|".join(alternatives))
            for start, end in zip(offsets, offsets[1:]):
                matches += [
                    (*match.span(), self._vocabulary.special[match[0]])
                    for match in pattern.finditer(data, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def _build_token_lists(token_at_byte: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Group tokens by word, given the id of the token that starts at each byte (-1 if none does)."""
    positions = np.flatnonzero(token_at_byte >= 0)
    return list_array(
        token_at_byte[positions].astype(np.int32), np.searchsorted(positions, offsets)
    )


def encode_greedy(
    vocabulary: Vocabulary, words: pa.BinaryArray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each word's greedy longest-match tokens and the indices of the words that fail BPE validation."""
    data, offsets = flatten_bytes(words)
    num_pieces = -(-np.diff(offsets) // _PIECE_BYTES)
    starts = np.repeat(offsets[:-1], num_pieces) + _PIECE_BYTES * concat_ranges(
        np.zeros_like(num_pieces), num_pieces
    )
    token_at_byte = vocabulary.longest_matches(
        data, starts, np.append(starts, len(data))[1:]
    )
    greedy_tokens = _build_token_lists(token_at_byte, offsets)
    tokens = token_at_byte[token_at_byte >= 0]
    word_indices = greedy_tokens.value_parent_indices().to_numpy()
    pairs = np.flatnonzero(word_indices[:-1] == word_indices[1:])
    invalid_pairs = pairs[~vocabulary.compatible(tokens[pairs], tokens[pairs + 1])]
    return greedy_tokens, np.unique(word_indices[invalid_pairs])


def _encode_words(vocabulary: Vocabulary, words: pa.BinaryArray) -> pa.ListArray:
    greedy_tokens, failed_indices = encode_greedy(vocabulary, words)
    is_short = pc.binary_length(words).to_numpy()[failed_indices] <= _SHORT_WORD_BYTES
    short_indices = failed_indices[is_short]
    long_indices = failed_indices[~is_short]
    data, offsets = flatten_bytes(words.take(short_indices))
    short_encoded = _build_token_lists(
        vocabulary.merge_side_by_side(data, offsets), offsets
    )
    long_encoded = pa.array(
        [vocabulary.merge(word) for word in words.take(long_indices).to_pylist()],
        greedy_tokens.type,
    )
    indices = np.arange(len(words))
    indices[np.append(short_indices, long_indices)] = len(words) + np.arange(
        len(failed_indices)
    )
    return pa.concat_arrays([greedy_tokens, short_encoded, long_encoded]).take(indices)


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    )
    data, offsets = flatten_bytes(vocabulary.tokens.take(valid_ids).fill_null(b""))
    text_bytes = binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_numpy(False)],
        pa.string(),
    )


def make_batch_encoder(vocabulary: Vocabulary, match_special: bool = True):
    """Return a function that maps batches of `doc_id` and `text` to batches of `doc_id` and `ids` inside a task."""
    classes = word_classes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary, classes, match_special)
        for chunk in chunks(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": encoder.encode(chunk["text"])}
            )
        del encoder
        release_memory()

    return encode_batches


def encode(
    docs: DataFrame, vocabulary: Vocabulary, match_special: bool = True
) -> DataFrame:
    """Tokenize each full text, returning `doc_id` and token `ids`. Null or empty text produces no tokens.

    No special tokens are added. A special token that appears literally in the text is encoded as its own id,
    or as ordinary text if `match_special` is false.
    """
    return select_id_and_text(docs).mapInArrow(
        make_batch_encoder(vocabulary, match_special), "doc_id long, ids array<int>"
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": _decode(vocabulary, batch["ids"])}
            )

    return tokens.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the `encode` output plus the text `decoded` in the same task, to show that the round trip is lossless."""
    encode_batches = make_batch_encoder(vocabulary)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches):
            yield batch.append_column("decoded", _decode(vocabulary, batch["ids"]))

    return select_id_and_text(docs).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )
