"""Test language identification: held-out accuracy, spans, and Viterbi decoding against a reference version."""

import numpy as np
import pytest

from quotemill.llm import language_id, queries
from quotemill.llm.viterbi import decode_spans
from tests.llm.support import (
    collect_sorted,
    make_documents,
    random_text,
    read_table_rows,
)

# Syllables of synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "the ing wh er ou ly sh",
    "bb": "sch ung ei er ö tz keit",
    "cc": "ра но ст ия ов ка",
}


def random_text_in_language(lang, seed, count):
    return random_text(seed, count, SYLLABLES[lang].split())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text_in_language(lang, n, 900 if lang == "aa" else 300), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    return language_id.train(
        make_documents(
            spark, [*rows, (None, None, "aa"), (1, "ελληνικά", None), (2, "123", "bb")]
        )
    )


def detect_languages(spark, model, rows):
    return [
        row[1]
        for row in collect_sorted(
            make_documents(spark, rows).select(
                "doc_id", language_id.detect_language(model)
            )
        )
    ]


@pytest.mark.parametrize("penalty", [1, 12, 400])
def test_viterbi_finds_optimal_score_for_each_sequence(penalty):
    offsets = np.cumsum([0, 1, 0, 255, 256, 2000, 3, 0])
    scores = (
        np.random.default_rng(penalty)
        .integers(-9, 1, (offsets[-1], 3))
        .astype(np.int32)
    )
    scores[600:1700] = 0
    sequence_ids, starts, ends, labels = decode_spans(scores, offsets, penalty)
    assert starts.tolist() == [0, *ends[:-1]] and ends[-1] == len(scores)
    for sequence_id in np.flatnonzero(np.diff(offsets)):
        best = np.zeros(3)
        for step in scores[offsets[sequence_id] : offsets[sequence_id + 1]]:
            best = np.maximum(best, best.max() - penalty) + step
        span_indices = np.flatnonzero(sequence_ids == sequence_id)
        assert (
            sum(
                scores[starts[n] : ends[n], labels[n]].sum() - penalty
                for n in span_indices
            )
            + penalty
            == best.max()
        )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        ("bb", random_text_in_language("bb", 11, 20).upper()),
        ("aa", random_text_in_language("aa", 12, 90)),
        ("cc", random_text_in_language("cc", 13, 1)),
    ]
    text = "😀 " + ", ".join(part for _, part in parts)
    text_with_foreign_word = f"{random_text_in_language('aa', 14, 20)} schung {random_text_in_language('aa', 15, 20)}"
    mixed, monolingual = detect_languages(
        spark, model, [(1, text), (2, text_with_foreign_word)]
    )
    assert [(span.lang, text[span.start : span.end]) for span in mixed.spans] == parts
    letter_fraction = sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))
    assert (mixed.lang, mixed.score) == ("aa", pytest.approx(letter_fraction))
    assert monolingual == ("aa", 1.0, [(0, len(text_with_foreign_word), "aa")])


def test_language_detection_handles_edge_cases(spark, model):
    rows = [
        (None, "keitung"),
        (1, None),
        (2, ""),
        (3, "12 \u0301 !"),
        (4, "ελληνικά"),
        (5, "ранока"),
        (5, "ранока"),
    ]
    rows += [(6, random_text_in_language("bb", 1, 400_000)), (7, "ing" * 100_000)]
    expected = [
        ("bb", 1),
        *[("und", 0)] * 3,
        ("aa", 0),
        ("cc", 1),
        ("cc", 1),
        ("bb", 1),
        ("aa", 1),
    ]
    assert [
        prediction[:2] for prediction in detect_languages(spark, model, rows)
    ] == expected
    docs = make_documents(spark, rows)
    assert collect_sorted(language_id.filter_by_language_score(docs, model)) == [
        r for r in collect_sorted(docs) if r.doc_id not in (1, 2, 3, 4)
    ]
    assert detect_languages(spark, model, []) == []


def test_filter_drops_text_without_majority_language(spark, model):
    parts = [random_text_in_language(lang, 1, 60) for lang in SYLLABLES]
    docs = make_documents(spark, [(1, " ".join(parts)), (2, " ".join(parts[:2]))])
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs, model).collect()
    ] == [2]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = make_documents(spark, [(1, "words"), (2, "42")])
    model = language_id.train(docs)
    assert [
        prediction.lang for prediction in detect_languages(spark, model, [(1, "words")])
    ] == ["und"]
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs, model).collect()
    ] == [1]


def test_train_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        language_id.train(
            make_documents(spark, [(n, "a", str(n)) for n in range(3)]), max_languages=2
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_sorted(queries.document_languages(spark, sample_dir))
    rows = zip(
        predictions, read_table_rows(sample_dir, "documents")["lang"], strict=True
    )
    is_correct = [row.lang_pred == lang for row, lang in rows if row.held_out]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
