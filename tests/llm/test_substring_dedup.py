"""Test the suffix array and substring deduplication against brute-force reference implementations."""

import random
from os.path import commonprefix

import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.substring_dedup import remove_repeats
from quotemill.llm.suffix_array import find_longest_repeats, rank_suffixes
from tests.llm import brute_force
from tests.llm.support import (
    collect_sorted,
    make_documents,
    replace_random_words,
    random_text,
    sha256,
    read_table_rows,
)


@pytest.fixture(scope="module")
def suffixes():
    """Return (sequence ID, suffix) for every position in random, periodic and duplicated sequences."""
    rng = random.Random(1)
    sequences = [
        [rng.choice([-5, 0, 7]) for _ in range(length)]
        for length in (1, 2, 3, 4, 40, 150)
    ]
    sequences += [[0] * 31, [1, 2] * 15, sequences[4]]
    return [
        (seq_id, tuple(seq[start:]))
        for seq_id, seq in enumerate(sequences)
        for start in range(len(seq))
    ]


def symbols(spark, suffixes):
    rows = [
        {"sequence": seq_id, "position": n, "symbol": suffix[0]}
        for n, (seq_id, suffix) in enumerate(suffixes)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_rank_suffixes_matches_sorted_suffixes(spark, suffixes):
    ranked = sorted(
        (row.rank, row.position)
        for row in rank_suffixes(symbols(spark, suffixes)).collect()
    )
    assert [suffixes[position][1] for _, position in ranked] == sorted(
        suffix for _, suffix in suffixes
    )


def test_finds_longest_repeats_up_to_depth_limit(spark, suffixes):
    expected = {
        position: max(
            len(commonprefix([suffix[:8], other]))
            for n, (_, other) in enumerate(suffixes)
            if n != position
        )
        for position, (_, suffix) in enumerate(suffixes)
    }
    assert dict(find_longest_repeats(symbols(spark, suffixes), 8).collect()) == expected


def assert_removes_all_repeats(spark, rows, window, **options):
    expected = zip(rows, brute_force.removed_spans([text for _, text in rows], window))
    assert collect_sorted(
        remove_repeats(make_documents(spark, rows), window, **options).orderBy(
            "n_bytes"
        )
    ) == [
        (doc_id, len((text or "").encode()), spans, deduped)
        for (doc_id, text), (spans, deduped) in expected
    ]


def test_remove_repeats_handles_edge_cases_and_length_boundary(spark):
    at_limit = random_text(1, 50)[:200]
    below_limit = random_text(2, 50)[:199]
    split_text = random_text(3, 50)[:300]
    long_text = random_text(4, 40_000)
    rows = [
        (None, f"a{at_limit}b"),
        (1, None),
        (2, ""),
        (3, at_limit),
        (4, f"c{below_limit}d"),
        (5, f"e{below_limit}f"),
        (6, split_text),
    ]
    rows += [
        (7, split_text[:150]),
        (8, split_text[150:]),
        (9, random_text(5, 60)),
        (9, random_text(5, 60)),
    ]
    rows += [(10, "x" * 200), (11, "y" * 201)]
    rows += [
        (12, "é" + random_text(6, 40)),
        (12, "©" + random_text(6, 40) + "é"),
        (13, "abc" * 50_000),
        (14, random_text(7, 9) * 7),
    ]
    rows += [
        (15, long_text + long_text[1000:1300]),
        (16, replace_random_words(long_text[:9000], 1, 30)),
    ]
    assert_removes_all_repeats(spark, rows, 200)


@pytest.mark.parametrize(("window", "alphabet"), [(12, "ab"), (40, "abcdef")])
def test_removes_frequent_overlapping_repeats_with_small_part_size(
    spark, window, alphabet
):
    rng = random.Random(window)
    shared_text = "".join(rng.choices(alphabet, k=4 * window))

    def random_fragment():
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.randrange(2 * window)] + "".join(
            rng.choices(alphabet, k=rng.randrange(9))
        )

    rows = [
        (doc_id, "".join(random_fragment() for _ in range(rng.randrange(6))))
        for doc_id in range(120)
    ]
    assert_removes_all_repeats(spark, rows, window, depth=3, part_bytes=100)


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_repeated_passages(spark, sample_dir):
    texts = read_table_rows(sample_dir, "documents")["text"]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for text, (spans, deduped) in zip(texts, brute_force.removed_spans(texts, 200))
    ]
    assert [
        row[1:] for row in collect_sorted(queries.repeated_passages(spark, sample_dir))
    ] == expected
