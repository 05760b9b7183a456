"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Compute a signature for each text's shingle set from the low 16 bits of each MinHash value. Any number of
   documents with identical sets collapse into a single node.
2. Split signatures into m chunks. Two signatures that differ in fewer than m * (e + 1) positions have a chunk with
   at most e mismatches. Each way of masking e positions of a chunk gives a key, so all such pairs share a key.
3. Cluster the nodes that share a key and are within that Hamming distance.
4. Within each cluster, verify matches using the Jaccard similarity of the full shingle sets.

Only the texts of clustered nodes are shuffled and compared, and neither step materializes pairs: see `linking`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from quotemill.llm.bloom import bloom_filter_join
from quotemill.llm.buffers import (
    chunks,
    flatten_bytes,
    split_lowercase_words,
    release_memory,
    window_hashes,
)
from quotemill.llm.corpus import (
    DOCUMENT_KEY,
    select_id_and_text,
    select_unique_documents,
    checkpoint_and_clean_up,
    save_checkpoint,
    text_hash,
    exclude_documents,
)
from quotemill.llm.linking import BLOCK_ROWS, link_groups
from quotemill.operators.components import connected_components
from quotemill.operators.joins import skew_join
from quotemill.session import SHUFFLE_PARTITIONS_KEY, ship_module_to_executors

ship_module_to_executors(__name__)

_SYMBOL_DTYPE = np.dtype("<u2")
# Long texts and large batches are processed in tiles, sized in shingles or signatures, or in matrix cells.
_TILE_SIZE = 2048
_TILE_CELLS = 1 << 22


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of `chunks` * `chunk_length` symbols, allowing `chunk_errors` mismatches in a chunk."""

    chunks: int
    chunk_length: int
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls, threshold: float, max_miss_rate: float = 1e-5, max_symbols: int = 128
    ) -> HammingIndex:
        """Return the most selective index whose false negative rate at `threshold` is at most `max_miss_rate`."""
        for chunk_length in range(8, 1, -1):
            for num_chunks in range(1, max_symbols // chunk_length + 1):
                if (index := cls(num_chunks, chunk_length)).miss_chance(
                    threshold
                ) <= max_miss_rate:
                    return index
        raise ValueError(
            f"No signature of {max_symbols} symbols serves a similarity of {threshold}"
        )

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity have signatures farther apart than the radius."""
        distances = range(self.radius + 1, self.symbols + 1)
        return sum(
            comb(self.symbols, k)
            * (1 - similarity) ** k
            * similarity ** (self.symbols - k)
            for k in distances
        )

    def _matrix(self, signatures: pa.BinaryArray) -> np.ndarray:
        return (
            flatten_bytes(signatures)[0].view(_SYMBOL_DTYPE).reshape(-1, self.symbols)
        )

    def keys(self, signatures: pa.BinaryArray) -> np.ndarray:
        """Return one row per signature, with a key for each chunk and combination of masked positions."""
        indices = np.arange(self.symbols).reshape(self.chunks, self.chunk_length)
        unmasked = np.array(
            [
                c
                for chunk in indices
                for c in combinations(chunk, self.chunk_length - self.chunk_errors)
            ]
        )
        multipliers = np.random.RandomState(1).randint(
            2**64, size=unmasked.shape, dtype=np.uint64
        )
        return (
            ((self._matrix(signatures)[:, unmasked] + np.uint64(1)) * multipliers)
            .sum(axis=2)
            .view(np.int64)
        )

    def within_radius(self, signatures: pa.BinaryArray) -> np.ndarray:
        """Return a boolean matrix marking the signature pairs whose Hamming distance is at most the radius."""
        symbols = self._matrix(signatures)
        return (symbols[:, None] != symbols).sum(axis=2, dtype=np.uint16) <= self.radius


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than `width` words form a single shingle."""
    words, offsets = split_lowercase_words(texts)
    words = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    hashes = vocab_hashes[words.indices.to_numpy()]
    shingles = window_hashes(hashes, width)
    sets = []
    for start, end in pairwise(offsets):
        is_short = end - start < width
        values = (
            window_hashes(hashes[start:end], end - start)
            if is_short
            else np.sort(shingles[start : end - width + 1])
        )
        sets.append(np.append(values[:1], values[1:][values[1:] != values[:-1]]))
    return sets


def similar_texts(texts: pa.Array, width: int, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix marking the text pairs whose full shingle sets have Jaccard similarity >= `threshold`."""
    sets = shingle_sets(texts.cast(pa.string()), width)
    sizes = np.array([len(shingles) for shingles in sets])
    shingle_ids = pd.factorize(np.concatenate(sets))[0]
    is_shared = np.bincount(shingle_ids) > 1
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    tile_ids, column = np.divmod(
        np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]],
        _TILE_CELLS // len(sets),
    )
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for tile_id in np.unique(tile_ids):
        in_tile = tile_ids == tile_id
        incidence = np.zeros((len(sets), column[in_tile].max() + 1), np.float32)
        incidence[row[in_tile], column[in_tile]] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return (
        intersection * threshold.denominator
        >= (sizes[:, None] + sizes - intersection) * threshold.numerator
    )


def _compute_signatures(texts: DataFrame, width: int, num_hashes: int) -> DataFrame:
    """Compute `n_shingles`, `set_digest` and the MinHash `signature` for each row, and assign a unique `row` id."""
    multipliers, increments = (
        np.random.RandomState(0).randint(
            2**32, size=(2, num_hashes, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_minhash(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(num_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _TILE_SIZE):
            permuted = multipliers * shingles[start : start + _TILE_SIZE].astype(
                np.uint32
            )
            permuted += increments
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(_SYMBOL_DTYPE).tobytes()

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signature": [compute_minhash(shingles) for shingles in sets],
                }
            )
        release_memory()

    schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, signature binary"
    return save_checkpoint(
        texts.mapInArrow(compute_sketches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )


def cluster_by_hamming_distance(
    signatures: DataFrame, index: HammingIndex, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the connected components formed by linking nodes whose signatures (`payload`) are within the radius."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch.slice(start, _TILE_SIZE)
            for batch in batches
            for start in range(0, len(batch), _TILE_SIZE)
        ):
            keys = index.keys(tile["payload"])
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": tile["node"].to_numpy().repeat(keys.shape[1]),
                }
            )

    # Each signature explodes into about a hundred rows, so repartition to give each task less than a file split.
    repartitioned = signatures.repartition(
        int(signatures.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), "node"
    )
    keys = repartitioned.mapInArrow(explode_keys, "group long, node long")
    members = keys.withColumn("bytes", lit(index.symbols * _SYMBOL_DTYPE.itemsize))
    return connected_components(
        link_groups(members, signatures, index.within_radius, block_rows)
    )


def _classes(
    docs: DataFrame, threshold: float, width: int, block_rows: int
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `n_shingles` for every row, with the `label` of its near-duplicate component."""
    index = HammingIndex.for_similarity(threshold)
    texts = select_id_and_text(docs, text_hash())
    sketches = _compute_signatures(texts, width, index.symbols)
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("row").alias("node"))
    )
    rows = save_checkpoint(
        skew_join(sketches, distinct_sets, ["set_digest"], "left").drop("set_digest")
    )
    nodes = rows.where("row = node")
    clusters = cluster_by_hamming_distance(
        nodes.select("node", col("signature").alias("payload")), index, block_rows
    )
    candidates = save_checkpoint(
        nodes.join(clusters, "node").select(
            *DOCUMENT_KEY, "node", col("component").alias("group")
        )
    )
    payload = col("text").cast("binary")
    clustered = save_checkpoint(
        bloom_filter_join(texts, candidates, DOCUMENT_KEY)
        .select(
            "group", "node", length(payload).alias("bytes"), payload.alias("payload")
        )
        .dropDuplicates(["node"])
    )
    match_fn = partial(
        similar_texts,
        width=width,
        threshold=Fraction(threshold).limit_denominator(10**6),
    )
    edges = link_groups(
        clustered.drop("payload"),
        clustered.select("node", "payload"),
        match_fn,
        block_rows,
    )
    label = coalesce("component", "node", "row").alias("label")
    return skew_join(rows, connected_components(edges), ["node"], "left").select(
        "doc_id", "text_hash", "n_shingles", label
    )


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` for every row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Documents are linked if their shingle sets have
    a Jaccard similarity of at least `threshold`; the false negative rate at the threshold is at most 1 in 100,000.
    Texts without words are never linked. Duplicate rows get the same result, and `component_id` is null only if
    every id in the component is null.
    """
    labelled = checkpoint_and_clean_up(
        docs.sparkSession, partial(_classes, docs, threshold, shingle_words, block_rows)
    )
    components = skew_join(
        labelled,
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")),
        ["label"],
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `mark_near_duplicates` component, preserving all columns."""
    labelled = checkpoint_and_clean_up(
        docs.sparkSession, partial(_classes, docs, threshold, shingle_words, block_rows)
    )
    row_counts = labelled.groupBy("label", "doc_id", "text_hash").count()
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    ranked = skew_join(
        row_counts,
        labelled.groupBy("label").agg(F.min(sort_key).alias("least")),
        ["label"],
    )
    # Most rows are unaffected, so only materialize and shuffle those that need to be dropped or deduplicated.
    affected = ranked.withColumn("stays", sort_key == col("least")).where(
        "not stays or count > 1"
    )
    affected = save_checkpoint(affected.select("doc_id", "text_hash", "stays"))
    unaffected = exclude_documents(docs, affected)
    duplicate_keys = affected.where("stays")
    return (
        unaffected
        if duplicate_keys.isEmpty()
        else unaffected.union(select_unique_documents(docs, duplicate_keys))
    )
