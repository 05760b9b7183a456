"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

1. Documents are split into windows that match the item sizes exactly. A window starts only at a shingle found in
   some item of its size: any other window can slide forward to such a shingle without losing overlap with an item.
2. Each window and item gets a 64-bit SimHash of its shingles.
3. The fingerprint is split into blocks, and the Hamming radius is distributed across them as allowed bit errors.
   Items are indexed under every block value within those errors, so a window joins to all items within the radius.
4. Candidate pairs are verified with the exact weighted Jaccard similarity of their shingle sets.

The corpus is never shuffled. The benchmark is broadcast in size-checked shards, with one corpus scan per shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    lit,
    log,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotemill.functions.binding import with_pushdown_barrier
from quotemill.llm.corpus import (
    DOCUMENT_KEY,
    save_checkpoint,
    text_hash,
    sanitized_text,
    exclude_documents,
)
from quotemill.operators.joins import skew_join

_NUM_BLOCKS = 8
_BLOCK_BITS = 64 // _NUM_BLOCKS


def _extract_words() -> Column:
    return regexp_extract_all(
        lower(sanitized_text()), lit(r"[\p{L}\p{N}\p{M}]+"), 0
    ).alias("words")


def _shingle_hash(pos: Column, width: int) -> Column:
    return xxhash64(*(get("words", pos + offset) for offset in range(width)))


def _shingle_positions(width: int) -> Column:
    return sequence(lit(0), greatest(size("words") - width, lit(0)))


def _distinct_shingles(width: int) -> Column:
    return array_distinct(
        transform(_shingle_positions(width), lambda pos: _shingle_hash(pos, width))
    ).alias("shingles")


def simhash(hashes: Column) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the hashes."""

    def append_majority_bit(fingerprint: Column, pos: Column) -> Column:
        set_count = aggregate(
            hashes, lit(0), lambda acc, value: acc + getbit(value, pos)
        )
        return shiftleft(fingerprint, 1).bitwiseOR(
            (2 * set_count > size(hashes)).cast("long")
        )

    return aggregate(
        sequence(lit(63), lit(0)), lit(0).cast("long"), append_majority_bit
    )


def _extract_block(fingerprint: Column, block: int) -> Column:
    return shiftrightunsigned(fingerprint, block * _BLOCK_BITS).bitwiseAND(
        2**_BLOCK_BITS - 1
    )


def _allowed_errors(radius: int) -> list[int]:
    """Return per-block bit error limits such that exceeding all of them implies a Hamming distance above `radius`."""
    return [(radius - block) // _NUM_BLOCKS for block in range(_NUM_BLOCKS)]


def _bit_flip_masks(radius: int) -> list[int]:
    """Return every allowed bit-flip mask for each block, with the block index in the high bits."""
    masks = range(2**_BLOCK_BITS)
    error_limits = enumerate(_allowed_errors(radius))
    return [
        block << _BLOCK_BITS | mask
        for block, limit in error_limits
        for mask in masks
        if mask.bit_count() <= limit
    ]


def join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join each window once to every `item` of the same `size` whose `fingerprint` differs in at most `radius` bits.

    The item index is broadcast, so the caller must bound the number of items.
    """
    fingerprint = col("fingerprint")
    blocks = array(
        *(_extract_block(fingerprint, block) for block in range(_NUM_BLOCKS))
    )
    index = items.withColumn(
        "flip", explode(expr(f"array({', '.join(map(str, _bit_flip_masks(radius)))})"))
    ).select(
        "item",
        "size",
        fingerprint.alias("item_fingerprint"),
        blocks[shiftright("flip", _BLOCK_BITS)].bitwiseXOR(col("flip")).alias("key"),
    )
    probes = windows.select("*", posexplode(blocks).alias("block", "value"))
    keyed_probes = probes.withColumn(
        "key", shiftleft("block", _BLOCK_BITS) + col("value")
    )
    diff_bits = fingerprint.bitwiseXOR(col("item_fingerprint"))
    error_limits = enumerate(_allowed_errors(radius))
    matching_blocks = [
        when(bit_count(_extract_block(diff_bits, block)) <= limit, block)
        for block, limit in error_limits
    ]
    return (
        keyed_probes.join(broadcast(index), ["size", "key"])
        .filter(
            (bit_count(diff_bits) <= radius)
            & (col("block") == coalesce(*matching_blocks))
        )
        .select(*windows.columns, "item")
    )


def _build_weighted_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Compute each item's `size` in words, its `fingerprint`, and its shingles grouped by weight into `classes`."""
    tokenized = (
        benchmark.select("item_id", with_pushdown_barrier(_extract_words()))
        .filter(size("words") > 0)
        .distinct()
    )
    surrogate_key = monotonically_increasing_id().alias("item")
    items = save_checkpoint(
        tokenized.select(
            surrogate_key,
            "item_id",
            size("words").alias("size"),
            _distinct_shingles(width),
        )
    )
    item_shingles = items.select(
        "item", xxhash64("shingles").alias("wording"), "shingles"
    )
    item_shingles = item_shingles.select(
        "item", "wording", explode("shingles").alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + log(count_distinct("wording")))).alias("weight")
    )
    weight_classes = (
        skew_join(item_shingles, weights, ["shingle"])
        .groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("classes"))
    )
    fingerprinted = items.select(
        "item", "item_id", "size", simhash(col("shingles")).alias("fingerprint")
    )
    return save_checkpoint(fingerprinted.join(weight_classes, "item"))


def _split_for_broadcast(
    items: DataFrame, rows_per_item: int, max_rows: int
) -> list[DataFrame]:
    """Hash-partition the items into shards that each broadcast at most `max_rows` rows or hold a single item."""
    num_shards = 1
    while True:
        shard = pmod(xxhash64("item"), lit(num_shards)).alias("shard")
        fits = (F.sum(col("size") + rows_per_item) <= max_rows) | (count("*") == 1)
        if items.groupBy(shard).agg(fits.alias("fits")).filter("not fits").isEmpty():
            return [items.filter(shard == shard_id) for shard_id in range(num_shards)]
        num_shards *= 2


def _build_candidate_windows(
    docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    start_shingles = items.select(
        "size", explode(flatten("classes.shingles")).alias("opening")
    ).distinct()
    window_key = ["doc_id", "text_hash", "first_word", "size"]
    return (
        docs.select("doc_id", text_hash(), _extract_words())
        .withColumn("first_word", explode(_shingle_positions(width)))
        .join(
            broadcast(start_shingles),
            _shingle_hash(col("first_word"), width) == col("opening"),
        )
        .select(
            *window_key,
            with_pushdown_barrier(
                F.slice("words", col("first_word") + 1, col("size")).alias("words")
            ),
        )
        .select(*window_key, with_pushdown_barrier(_distinct_shingles(width)))
        .select(
            "*", with_pushdown_barrier(simhash(col("shingles")).alias("fingerprint"))
        )
    )


def _weighted_jaccard() -> Column:
    """Compute the weighted Jaccard similarity of the shingle sets. Shingles only in the window have weight 1."""

    def weighted_sum(counts: Column) -> Column:
        return aggregate(
            zip_with("classes.weight", counts, lambda w, n: w * n),
            lit(0.0),
            lambda a, b: a + b,
        )

    shared_counts = transform(
        "classes.shingles", lambda shingles: size(array_intersect(shingles, "shingles"))
    )
    item_counts = transform("classes.shingles", lambda shingles: size(shingles))
    return weighted_sum(shared_counts) / (
        weighted_sum(item_counts)
        + size(array_except("shingles", flatten("classes.shingles")))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 19,
    most_broadcast_rows: int = 1 << 22,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `item_id`, and the best window's `similarity` and `first_word` for each match.

    `benchmark` must have `item_id` and `text`. Words are lowercased runs of letters and digits, so matching ignores
    case, spacing and punctuation. A shingle that occurs in n distinct items has weight 1 / (1 + ln n), which
    down-weights shared templates. Verbatim items are always found. The default radius gives 99.9% recall for
    windows that share just 0.8 of the shingles.

    An item shorter than one shingle matches only a text with exactly those words, and an item with no words
    matches nothing. Duplicate documents or items produce one row; ties are broken by the earliest window.
    """
    items = _build_weighted_items(benchmark, shingle_words)

    def score_shard(shard: DataFrame) -> DataFrame:
        candidates = join_within_radius(
            _build_candidate_windows(docs, shard, shingle_words), shard, radius
        )
        pairs = candidates.join(
            broadcast(shard.select("item", "item_id", "classes")), "item"
        )
        similarity = with_pushdown_barrier(_weighted_jaccard().alias("similarity"))
        return pairs.select("doc_id", "text_hash", "item_id", "first_word", similarity)

    scored = reduce(
        DataFrame.union,
        map(
            score_shard,
            _split_for_broadcast(
                items, len(_bit_flip_masks(radius)), most_broadcast_rows
            ),
        ),
    )
    best_window_start = min_by("first_word", struct(-col("similarity"), "first_word"))
    return (
        scored.filter(col("similarity") >= threshold)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            best_window_start.alias("first_word"),
        )
    )


def mark_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the best match's `item_id` and `similarity` for every row.

    Unmatched rows get a null `item_id` and a `similarity` of 0. Ties are broken by the smallest item id.
    """
    by_document = matches.groupBy("doc_id", "text_hash").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    marked = skew_join(
        docs.select("doc_id", text_hash()), by_document, DOCUMENT_KEY, "left"
    )
    return marked.fillna({"n_items": 0, "similarity": 0.0}).select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by `find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, save_checkpoint(matches.select(*DOCUMENT_KEY).distinct())
    )
