"""Exact deduplication with a two-pass Bloom prefilter, using only DataFrame functions.

The first pass inserts a hash of every text into a counting Bloom filter capped at two, and keeps the bits that
were set twice. The second pass probes the filter for every row. A row with a bit that was set only once is unique
and bypasses the shuffle; only the remaining rows are shuffled and grouped by SHA-256. Texts are duplicates if they
are identical after lowercasing A-Z; null is treated as an empty string.

All bits for a hash fall in one 64-bit word. The counting filter grows with the table and stays distributed across
the cluster. Its twice-set bits are folded into at most `max_words` words for broadcasting. If these saturate,
more rows are shuffled but the result does not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from quotemill.llm.bloom import (
    MAX_WORDS,
    bit_mask,
    split,
    word_index,
    required_word_count,
)
from quotemill.llm.corpus import ascii_lower, save_checkpoint, sanitized_text
from quotemill.operators.joins import skew_join


def _digest() -> Column:
    return unhex(sha2(ascii_lower(sanitized_text()), 256)).alias("digest")


def _accumulate_bloom_masks(seen: Column, entry: Column) -> Column:
    repeated_bits = when(entry["count"] > 1, entry["mask"]).otherwise(
        seen["once"].bitwiseAND(entry["mask"])
    )
    return struct(
        seen["once"].bitwiseOR(entry["mask"]).alias("once"),
        seen["twice"].bitwiseOR(repeated_bits).alias("twice"),
    )


def split_duplicate_candidates(
    df: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `digest` is definitely unique and those that may be duplicates."""
    word = word_index(col("digest"), required_word_count(df))
    mask = bit_mask(col("digest"))
    initial_state = expr("named_struct('once', 0L, 'twice', 0L)")
    repeated_bits = save_checkpoint(
        df.groupBy(word.alias("word"), mask.alias("mask"))
        .count()
        .groupBy("word")
        .agg(
            aggregate(
                collect_list(struct("mask", "count")),
                initial_state,
                _accumulate_bloom_masks,
            ).alias("seen")
        )
        .filter(col("seen.twice") != 0)
        .groupBy((col("word") % max_words).alias("word"))
        .agg(bit_or("seen.twice").alias("bits"))
    )
    return split(df, repeated_bits, word % max_words, mask)


def mark_duplicates(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for every row.

    Each duplicate group keeps its largest id, which is null only if all its ids are null. Identical rows each
    count towards `group_size` and get the same result.
    """
    unique, candidates = split_duplicate_candidates(
        save_checkpoint(docs.select("doc_id", _digest())), max_words
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(
        skew_join(candidates, save_checkpoint(groups), ["digest"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Ties are broken arbitrarily."""
    unique, candidates = split_duplicate_candidates(
        docs.select(struct("*").alias("document"), _digest()), max_words
    )
    deduplicated = candidates.groupBy("digest").agg(
        max_by("document", struct("document.doc_id")).alias("document")
    )
    return unique.unionByName(deduplicated).select("document.*")
