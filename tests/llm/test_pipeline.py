"""Test the corpus pipeline, stage by stage and end to end."""

import pytest

import corpus_pipeline
from quotemill.llm.corpus import save_checkpoint
from tests.llm.support import (
    collect_sorted,
    make_documents,
    replace_random_words,
    random_text,
    sha256,
)

BENCHMARK_ITEM = random_text(0, 30)
ROWS = [
    (None, random_text(1, 50), None),
    (1, None, "aa"),
    (2, "", "aa"),
    (3, "12345 !!!", "aa"),
    (4, random_text(2, 80), "aa"),
    (5, random_text(2, 80).upper(), "aa"),
    (6, random_text(3, 200), "aa"),
    (6, random_text(3, 200), "aa"),
    (7, replace_random_words(random_text(3, 200), 1, 2), "aa"),
    (8, f"{random_text(4, 40)} {BENCHMARK_ITEM} {random_text(5, 40)}", "aa"),
    (9, random_text(6, 100_000), "aa"),
]


@pytest.fixture
def folder(spark, tmp_path):
    items = spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_others(spark, folder, tokenizer):
    docs = make_documents(spark, ROWS)
    input_by_id = {row.doc_id: row for row in docs.collect()}
    *filters, (_, encode) = corpus_pipeline.STAGES
    expected_ids = [
        [None, 4, 5, 6, 6, 7, 8, 9],
        [None, 5, 6, 7, 8, 9],
        [None, 5, 6, 8, 9],
        [None, 5, 6, 9],
    ]
    for (_, stage), ids in zip(filters, expected_ids, strict=True):
        docs = save_checkpoint(stage(spark, docs, folder))
        assert collect_sorted(docs) == [input_by_id[doc_id] for doc_id in ids]
    encoded = [
        (n, tokenizer.encode(input_by_id[n].text).ids, input_by_id[n].text)
        for n in expected_ids[-1]
    ]
    assert collect_sorted(encode(spark, docs, folder)) == [
        (n, ids, len(ids), sha256(text)) for n, ids, text in encoded
    ]


@pytest.mark.parametrize(
    ("rows", "staying"), [([], []), (ROWS[:-1], [None, 5, 6])], ids=["empty", "odd"]
)
def test_pipeline_end_to_end(spark, folder, tokenizer_dir, rows, staying):
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert [
        row.doc_id for row in collect_sorted(corpus_pipeline.run(spark, folder))
    ] == staying
