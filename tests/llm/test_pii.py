"""Test PII detection: rule-based matches against reference regexes, and the model on unseen texts.

All addresses and numbers here are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import pii, queries
from quotemill.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from quotemill.llm.pii_examples import generate_synthetic_examples
from quotemill.llm.pii_formats import KINDS
from tests.llm import brute_force
from tests.llm.support import (
    assert_no_python_operators,
    collect_sorted,
    make_documents,
    random_text,
    sha256,
    read_table_rows,
)
from tests.support import get_plan_operators


@pytest.fixture(scope="module")
def detect(spark):
    detector = pii.train(generate_synthetic_examples(spark))
    return lambda rows: collect_sorted(
        pii.detect_pii(make_documents(spark, rows), detector)
    )


def test_rule_based_spans_match_reference_and_are_always_retained(detect):
    rng = random.Random(1)
    fragments = [
        *"@..-+  ()a0159😀\n",
        "a@b.c",
        "10.2",
        "255.",
        "256.",
        "0001.",
        "+1 (555) ",
    ]
    fragments += ["4111 1111 ", "1111-1111", "\ufeff"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        "4111 1111 1111 1111",
        "a@b.c_d@e.f",
        "99999999999.1.1.1 1.2.3.4.5.6.7.8",
        "+1.2.3.44556677@a.b",
    ]
    detections = detect(enumerate(texts))
    assert [row.certain for row in detections] == [
        brute_force.find_pii_spans(text) for text in texts
    ]
    assert {span.kind for row in detections for span in row.certain} == set(KINDS)
    for row in detections:
        assert set(row.certain) <= set(row.spans)
        assert row.spans == sorted(
            row.spans, key=lambda span: (KINDS.index(span.kind), span.start)
        )


def test_model_redacts_obfuscated_pii_and_ignores_other_numbers(detect):
    redactions = {
        "😀 Write to jane [at] example [dot] org, or to joe@example.com.": "😀 Write to [EMAIL], or to [EMAIL].",
        "Blocked 203[.]0[.]113[.]9 and 2001:db8::8a2e:7334 today": "Blocked [IP] and [IP] today",
        "Her Amex is 3782 822463 10005.": "Her Amex is [CARD].",
        "Ring (212) 555-0147 after six": "Ring [PHONE] after six",
        "phone: 2125550147": "phone: [PHONE]",
        "so +1 (212) 555-0147 4111111111111111 and": "so [PHONE] [CARD] and",
        "so 4111111111111111 198.51.100.7 and": "so [CARD] [IP] and",
    }
    non_pii = [
        "order 2125550147",
        "on 2024-03-14 at 12:30:45",
        "ISBN 978-3-161-48410-0",
        "some 1.250.000 people",
    ]
    redactions |= dict(zip(non_pii, non_pii))
    assert [row.redacted for row in detect(enumerate(redactions))] == list(
        redactions.values()
    )


def test_precision_and_recall_on_held_out_examples(spark, detect):
    examples = generate_synthetic_examples(spark, 2000, first=10**6).collect()
    detections = detect(enumerate(example.text for example in examples))
    rule_based = {(n, span) for n, row in enumerate(detections) for span in row.certain}
    predicted = {
        (n, span) for n, row in enumerate(detections) for span in row.spans
    } - rule_based
    expected = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    } - rule_based
    assert len(predicted & expected) > max(
        0.95 * len(predicted), 0.9 * len(expected), 500
    )


def test_redaction_handles_edge_cases_and_long_texts(detect):
    pii_dense_text = "é a@b.co 10.0.0.1 (212) 555-0147, " * 5000
    long_texts = [
        "a" * 500_000,
        "1" * 300_000,
        "a." * 100_000,
        "+1" + " " * 200_000,
        random_text(1, 100_000),
    ]
    rows = [
        (None, "a@b.co"),
        (1, None),
        (2, ""),
        (3, "x 1.2.3.4"),
        (3, "x 1.2.3.4"),
        (4, pii_dense_text),
    ]
    rows += enumerate(long_texts, 5)
    expected = [
        "[EMAIL]",
        "",
        "",
        "x [IP]",
        "x [IP]",
        "é [EMAIL] [IP] [PHONE], " * 5000,
        *long_texts,
    ]
    assert [
        row.redacted == text for row, text in zip(detect(rows), expected, strict=True)
    ] == [True] * len(rows)
    assert detect([]) == []


def test_boosted_trees_are_calibrated_and_match_generated_sql(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (8000, 3))
    true_probs = np.where((features[:, 0] > 1) & (features[:, 1] < 4), 0.9, 0.2)
    labels = rng.random(8000) < true_probs
    trees = BoostedTrees.fit(features[:5000], labels[:5000], count=8, depth=2)
    slope, intercept = platt_scaling(trees.margins(features[5000:]), labels[5000:])
    assert (
        np.abs(sigmoid(slope * trees.margins(features) + intercept) - true_probs).mean()
        < 0.03
    )
    margins_df = spark.createDataFrame(
        pa.table({"f": features[:99].tolist()})
    ).selectExpr(trees.margin_sql("f"))
    assert [row[0] for row in margins_df.collect()] == pytest.approx(
        trees.margins(features[:99])
    )


def test_personal_data(spark, sample_dir, written):
    result = queries.personal_data(spark, sample_dir)
    assert_no_python_operators(*written, result)
    assert "Exchange" not in get_plan_operators(result)
    num_docs_with_model_spans = 0
    for row, text in zip(
        collect_sorted(result),
        read_table_rows(sample_dir, "documents")["text"],
        strict=True,
    ):
        spans = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in KINDS),
            sha256(serialized_spans),
        )
        num_docs_with_model_spans += row.spans != serialized_spans
    assert num_docs_with_model_spans < 5
