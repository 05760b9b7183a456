"""DataFrame-backed Bloom filters that avoid shuffling rows with no possible join match.

All bits for a key fall in one 64-bit word, so a filter is a table of `word` and `bits`, built with one aggregation
and probed with one broadcast join. It is capped at `max_words` rows. Too many keys saturate the filter, which
shuffles more rows but does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quotemill.operators.joins import skew_join

MAX_WORDS = 1 << 22
# These give a false positive rate of about 1 in 200 until the filter saturates.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def required_word_count(df: DataFrame) -> int:
    """Return the filter size, in 64-bit words, needed for one key per row."""
    return df.count() // _KEYS_PER_WORD + 1


def word_index(key: Column, num_words: int) -> Column:
    """Return the index of the filter word that the key hashes to."""
    return pmod(xxhash64(key), lit(num_words))


def bit_mask(key: Column) -> Column:
    """Return the mask of bits that the key sets in its word."""
    positions = (
        xxhash64(lit(seed), key).bitwiseAND(63).cast("int")
        for seed in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )


def split(
    df: DataFrame, bloom_filter: DataFrame, word: Column, mask: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite misses and possible matches. The caller must bound the broadcast filter's size."""
    probed = df.join(broadcast(bloom_filter), word == col("word"), "left")
    might_contain = mask.bitwiseAND(bitwise_not(coalesce("bits", lit(0)))) == 0
    return probed.filter(~might_contain).select(*df.columns), probed.filter(
        might_contain
    ).select(*df.columns)


def bloom_filter_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Run `skew_join` on only the rows that pass a Bloom filter. Intended for wide, mostly unmatched rows.

    `lookup` is read three times, so it should be checkpointed. A left join scans `df` twice.
    """
    num_words = min(required_word_count(lookup), max_words)
    # Cast to the lookup's types, because equal values of different types hash differently.
    key = struct(*(col(name).cast(lookup.schema[name].dataType) for name in join_keys))
    word = word_index(key, num_words)
    mask = bit_mask(key)
    bloom_filter = lookup.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    unmatched, candidates = split(df, bloom_filter, word, mask)
    joined = skew_join(candidates, lookup, join_keys, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
