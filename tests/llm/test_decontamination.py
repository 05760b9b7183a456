"""Test benchmark decontamination against a brute-force comparison of every window with every item."""

import random

import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    join_within_radius,
    mark_contaminated,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_no_python_operators,
    collect_sorted,
    make_documents,
    replace_random_words,
    random_text,
    read_table_rows,
)


def make_benchmark(spark, rows):
    schema = pa.schema(
        {
            "item_id": pa.int64(),
            "text": pa.string(),
            "words": pa.string(),
            "size": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def pad_with_random_text(seed, passage):
    return f"{random_text(seed, 30)} {passage} {random_text(-seed - 0.5, 30)}"


@pytest.mark.parametrize("radius", [3, 19])
def test_join_returns_each_pair_within_hamming_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    strided_bits = [8 * (n % 8) + n // 8 for n in range(64)]
    bit_flips = [
        strided_bits[:radius],
        strided_bits[-radius:],
        *(rng.sample(range(64), radius + n % 3 - 1) for n in range(30)),
    ]
    windows = [
        item ^ sum(1 << bit for bit in bits) for item in items for bits in bit_flips
    ]

    def make_fingerprints(id_col, values):
        columns = {
            id_col: range(len(values)),
            "size": [1] * len(values),
            "fingerprint": [v - 2**63 for v in values],
        }
        return spark.createDataFrame(pa.table(columns))

    result = join_within_radius(
        make_fingerprints("window", windows), make_fingerprints("item", items), radius
    ).select("window", "item")
    expected = [
        (w, i)
        for w, a in enumerate(windows)
        for i, b in enumerate(items)
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(result.collect()) == expected


def test_sharded_search_matches_brute_force_on_edited_items(spark):
    template = random_text(99, 70)
    items = [random_text(100 + n, 20 + 25 * n) for n in range(6)] + [
        f"{template} {random_text(200 + n, 8)}" for n in range(4)
    ]
    texts = [
        pad_with_random_text(n, replace_random_words(items[n % 6], n, n // 6))
        for n in range(18)
    ]
    texts += [
        items[0].upper().replace(" ", ",\n"),
        items[3].split(" ", 4)[4],
        items[4][:-30],
        items[5][:400],
    ]
    texts += [
        pad_with_random_text(30, template),
        pad_with_random_text(31, items[7]),
        pad_with_random_text(32, f"{items[1]} and {items[2]}"),
        random_text(33, 500),
    ]
    matches = find_contamination(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, enumerate(items)),
        most_broadcast_rows=2000,
    )
    expected = brute_force.contamination_scores(texts, items, 0.8)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches.collect()
    } == pytest.approx(expected)
    assert min(expected.values()) < 0.85 and not {21, 22, 25} & {
        doc_id for doc_id, _ in expected
    }


def test_decontamination_handles_edge_cases(spark):
    item = random_text(1, 14)
    items = make_benchmark(
        spark,
        [(8, item), (7, item), (7, item), (1, None), (2, "?!"), (None, "Too short")],
    )
    rows = [
        (None, item),
        (1, None),
        (2, ""),
        (3, pad_with_random_text(2, item)),
        (3, pad_with_random_text(2, item)),
        (4, "too short"),
    ]
    docs = make_documents(
        spark,
        [*rows, (4, "this is far too short"), (5, f"{random_text(3, 300_000)} {item}")],
    )
    matches = find_contamination(docs, items)
    flagged = (True, 2, 7, 1.0)
    clean = (False, 0, None, 0.0)
    marked = collect_sorted(mark_contaminated(docs, matches).orderBy("contaminated"))
    assert [row[1:] for row in marked] == [
        flagged,
        clean,
        clean,
        flagged,
        flagged,
        clean,
        (True, 1, None, 1.0),
        flagged,
    ]
    assert collect_sorted(drop_contaminated(docs, matches)) == [
        r for r in collect_sorted(docs) if not r.text or r.text.startswith("this")
    ]


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "a b c d e f")])
    empty_docs = make_documents(spark, [])
    assert (
        mark_contaminated(
            empty_docs,
            find_contamination(empty_docs, make_benchmark(spark, [(1, "a b c d e f")])),
        ).collect()
        == []
    )
    assert mark_contaminated(
        docs, find_contamination(docs, make_benchmark(spark, []))
    ).collect() == [(1, False, 0, None, 0.0)]


def test_benchmark_leaks(spark, sample_dir, written):
    docs = read_table_rows(sample_dir, "documents")
    result = queries.benchmark_leaks(spark, sample_dir)
    matches = brute_force.contamination_scores(
        docs["text"], read_table_rows(sample_dir, "benchmark")["text"], 0.8
    )
    expected = {docs["doc_id"][text_idx] for text_idx, _ in matches}
    assert expected and [row[:2] for row in collect_sorted(result)] == [
        (n, n in expected) for n in docs["doc_id"]
    ]
    assert_no_python_operators(*written, result)
