"""Test context-tree weighting and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from quotemill.llm import queries
from quotemill.llm.lm_scoring import score_ngrams, score_texts
from tests.llm import brute_force
from tests.llm.support import (
    collect_sorted,
    make_documents,
    random_text,
    read_table_rows,
)
from tests.support import get_plan_operators


def unigram_baseline_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*brute_force.words(text), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*brute_force.words(text), None]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield pytest.approx(
            (len(token_counts), sum(count > 0 for count in token_counts), total, score)
        )


@pytest.mark.parametrize(("depth", "most_local_keys"), [(0, 0), (3, 40)])
def test_scores_match_reference_on_edge_cases(spark, depth, most_local_keys):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "A\tb\x0bÉ\xa0é \0"),
        (3, "A\tb\x0bÉ\xa0é \0"),
        (4, "a"),
    ]
    rows += [
        (5, random_text(1, 300)),
        (6, " \n"),
        (7, random_text(2, 60).upper()),
        (8, "日本語 a"),
        (8, "</s> ta"),
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id < 7]
    scorer = brute_force.context_tree_scorer(train_texts, depth)
    result = collect_sorted(
        score_texts(
            make_documents(spark, rows), col("doc_id") < 7, depth, most_local_keys
        ).orderBy("score")
    )
    assert [row.score for row in result] == pytest.approx(
        [scorer(text) for _, text in rows]
    )
    assert [row[1:5] for row in result] == list(
        unigram_baseline_scores(train_texts, [text for _, text in rows])
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    ngrams = spark.range(3 * 256).selectExpr(
        "id + 97 * 65536 as key", "1L as uses", "if(id < 400, id % 7 * id, 0) as n"
    )
    sums = (
        score_ngrams(ngrams, 2)
        .groupBy(shiftright("key", 8))
        .agg(F.sum(F.pow(10, "score")))
    )
    assert [row[1] for row in sums.collect()] == pytest.approx([1, 1, 1])


def test_does_not_broadcast_tables_that_scale_with_corpus(spark):
    ngrams = spark.range(1000).selectExpr("id * 997 as key", "1L as uses", "1L as n")
    docs = make_documents(
        spark, [(doc_id, random_text(doc_id, 50)) for doc_id in range(5)]
    )
    for result, expected_count in (
        (score_ngrams(ngrams, 2), 1000),
        (score_texts(docs, lit(True), 1, most_local_keys=10), 5),
    ):
        assert len(result.collect()) == expected_count
        assert "BroadcastExchange" not in get_plan_operators(result)


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    text = random_text(1, 400_000)
    (row,) = score_texts(
        make_documents(spark, [(1, text)]), lit(False), depth=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        400_001,
        0,
        0,
        0,
    )
    assert (row.score, row.bits_per_byte) == pytest.approx(
        (-(len(text) + 1) * math.log10(256), 8)
    )


def test_empty_table_returns_no_scores(spark):
    assert score_texts(make_documents(spark, []), lit(True), depth=1).collect() == []


def test_text_scores(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    result = collect_sorted(queries.text_scores(spark, sample_dir))
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs["doc_id"]]
    train_texts = [
        text for text, is_held_out in zip(docs["text"], held_out) if not is_held_out
    ]
    assert [row.held_out for row in result] == held_out
    assert [row[2:6] for row in result] == list(
        unigram_baseline_scores(train_texts, docs["text"])
    )
    assert (
        sum(row.bits_per_byte for row in result if row.held_out) / sum(held_out) < 2.6
    )
