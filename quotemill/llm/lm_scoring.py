"""Score texts with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) and a unigram baseline.

A byte is encoded as eight binary decisions. Each decision has a context tree over the preceding bytes, whose nodes
count the zeros and ones that followed in training. A node's weighted probability is the mean of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities, which gives a mixture
over all pruned trees of every depth.

The tree is stored as one DataFrame per level. Counts are aggregated bottom-up and predictions are mixed top-down
with joins, so no part of the tree has to fit on one machine. The model is frozen after training, so scores do not
depend on the order in which texts are scored.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    getbit,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    struct,
    when,
)

from quotemill.llm.buffers import binary_array, flatten_bytes, split_lowercase_words
from quotemill.llm.corpus import (
    checkpoint_and_clean_up,
    save_checkpoint,
    sanitized_text,
)
from quotemill.llm.key_tables import MAX_LOCAL_KEYS, KeyTable, count_keys, sum_values
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Sentinel byte that never occurs in UTF-8. It terminates each text and pads the context before its start.
BOUNDARY = 0xFF
_MAX_DEPTH = 6


def word_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize each text into lowercase words plus an empty end token. Return the tokens and per-text offsets."""
    words, offsets = split_lowercase_words(texts)
    data, bounds = flatten_bytes(words)
    return binary_array(
        data, np.insert(bounds, offsets[1:], bounds[offsets[1:]])
    ), offsets + np.arange(len(offsets))


def byte_grams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return an n-gram for each lowercased byte and end-of-text marker, along with per-text offsets.

    Each n-gram is an integer that packs the byte (least significant) and the `depth` preceding bytes.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    padded = np.insert(data, np.append(np.zeros(8, int), offsets[1:]), BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    ngram_mask = 256 ** (depth + 1) - 1
    ngrams = np.ndarray(offsets[-1], ">i8", padded, offset=1, strides=1) & ngram_mask
    for position in range(1, depth):
        near_start = offsets[:-1] + position - 1
        ngrams[near_start[near_start < offsets[1:]]] |= ngram_mask - (256**position - 1)
    return pa.array(ngrams), offsets


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at x + 6, accurate to nine digits for x >= 0.5."""
    shifted = x + 6
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    rising_factorial = math.prod((x + step for step in range(1, 6)), start=x)
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability of the bits observed at a node."""
    zeros = col("zeros") + 0.5
    ones = col("ones") + 0.5
    return (
        _log_gamma(zeros)
        + _log_gamma(ones)
        - _log_gamma(zeros + ones)
        - math.log(math.pi)
    )


def _ancestor(depth: int) -> Column:
    """Return the id of the node's ancestor at `depth`.

    The low byte of an id holds a leading 1 and the bits already encoded. The context bytes sit above it, with
    the most recent one lowest.
    """
    return col("node").bitwiseAND(256 ** (depth + 1) - 1)


def _expand_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into the eight (leaf `node`, `bit`) pairs that encode its last byte."""
    context = col("key").bitwiseAND(~0xFF)
    marked = col("key").bitwiseAND(0xFF) + 256
    decisions = [
        struct(
            (context + shiftright(marked, pos + 1)).alias("node"),
            getbit(marked, lit(pos)).alias("bit"),
        )
        for pos in range(8)
    ]
    return ngrams.select("*", inline(array(*decisions)))


def _build_tree_levels(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the levels, roots first, with each node's counts and `trust` (the posterior weight of its KT estimate)."""
    ones = F.sum(col("n") * col("bit"))
    log_kt = _log_kt_estimate()
    leaves = decisions.groupBy("node").agg(
        (F.sum("n") - ones).alias("zeros"), ones.alias("ones")
    )
    levels = [
        save_checkpoint(leaves.withColumns({"log_weighted": log_kt, "trust": lit(1.0)}))
    ]
    for parent_depth in reversed(range(depth)):
        sums = [
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("split"),
        ]
        nodes = (
            levels[0]
            .groupBy(_ancestor(parent_depth).alias("node"))
            .agg(*sums)
            .withColumn("own", log_kt)
        )
        log_odds = col("split") - col("own")
        log_weighted = (
            greatest("own", "split") + log1p(exp(-F.abs(log_odds))) - math.log(2)
        )
        weighted_nodes = nodes.withColumns(
            {"log_weighted": log_weighted, "trust": 1 / (1 + exp(log_odds))}
        )
        levels.insert(0, save_checkpoint(weighted_nodes.drop("own", "split")))
    return levels


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute `score` from byte n-gram counts: the log10 probability of each n-gram's last byte given its context.

    All joins are sort-merge joins. Otherwise Spark would estimate the size of a level, or of the exploded bit
    decisions, from the compressed files and broadcast tables that can need a hundred times as much memory.
    There are no hot keys: a node has at most 256 children, and at most 256 n-grams share a leaf.
    """
    decisions = _expand_bit_decisions(ngrams)
    roots, *child_levels = _build_tree_levels(decisions, depth)

    def update_mixture(nodes: DataFrame) -> DataFrame:
        weight_per_count = col("rest") * col("trust") / (col("zeros") + col("ones") + 1)
        return nodes.select(
            "node",
            (col("p_zero") + weight_per_count * (col("zeros") + 0.5)).alias("p_zero"),
            (col("p_one") + weight_per_count * (col("ones") + 0.5)).alias("p_one"),
            (col("rest") * (1 - col("trust"))).alias("rest"),
        )

    mixture = update_mixture(
        roots.withColumns({"p_zero": lit(0.0), "p_one": lit(0.0), "rest": lit(1.0)})
    )
    for parent_depth, level in enumerate(child_levels):
        parents = mixture.withColumnRenamed("node", "parent").hint("merge")
        mixture = update_mixture(
            level.join(parents, _ancestor(parent_depth) == col("parent"))
        )
    bit_probability = when(col("bit") == 1, col("p_one")).otherwise(col("p_zero"))
    predictions = decisions.join(mixture.hint("merge"), "node")
    return predictions.groupBy("key", "uses").agg(
        F.sum(log10(bit_probability)).alias("score")
    )


def score_texts(
    docs: DataFrame,
    trains: Column,
    depth: int = 4,
    most_local_keys: int = MAX_LOCAL_KEYS,
) -> DataFrame:
    """Train on the rows where `trains` is true, using contexts of up to `depth` bytes, and score every row.

    `score` is the log10 probability of the text's ASCII-lowercased bytes and end marker. `bits_per_byte` is the
    corresponding code length per byte, counting the end marker. The baseline splits on ASCII whitespace and
    appends an end token. `base_score` sums the tokens' log10 probabilities with add-half smoothing, `n_known`
    counts how many of the `n_tokens` were seen in training, and `train_tokens` is the training token count.
    A null or empty text consists of only the end marker. With no training data, each byte costs 8 bits.
    """
    if not 0 <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {_MAX_DEPTH}")
    texts = docs.select(sanitized_text(), trains.eqNullSafe(True).alias("trains"))
    to_ngrams = partial(byte_grams, depth=depth)
    ngrams = checkpoint_and_clean_up(
        docs.sparkSession,
        lambda: score_ngrams(count_keys(texts, to_ngrams, "long"), depth),
    )
    word_counts = count_keys(texts, word_tokens, "binary")
    train_tokens, vocab_size = word_counts.agg(
        coalesce(F.sum("n"), lit(0)), count_if(col("n") > 0)
    ).first()
    unigrams = word_counts.select(
        "key",
        "uses",
        lit(1.0).alias("n_tokens"),
        (col("n") > 0).cast("double").alias("n_known"),
        log10((col("n") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))).alias(
            "base_score"
        ),
    )
    tables = [
        KeyTable(word_tokens, unigrams),
        KeyTable(to_ngrams, ngrams.withColumn("n_coded", lit(1.0))),
    ]
    return sum_values(docs, tables, most_local_keys).select(
        "doc_id",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-col("score") * math.log2(10) / col("n_coded")).alias("bits_per_byte"),
    )
