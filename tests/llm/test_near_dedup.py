"""Test near-duplicate connected components against a brute-force comparison of all pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.linking import link_groups
from quotemill.llm.near_dedup import (
    HammingIndex,
    drop_near_duplicates,
    cluster_by_hamming_distance,
    mark_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.support import (
    collect_sorted,
    make_documents,
    replace_random_words,
    random_text,
    read_table_rows,
)


def perturb_signature(signature, positions, rng):
    perturbed = signature.copy()
    perturbed[positions] ^= rng.integers(1, 1 << 16, len(positions), np.uint16)
    return perturbed


@pytest.mark.parametrize(
    "index", [HammingIndex(4, 3, 0), HammingIndex(3, 4, 1), HammingIndex(2, 6, 2)]
)
def test_signatures_within_hamming_radius_share_index_key(index):
    rng = np.random.default_rng(1)
    signature = rng.integers(0, 1 << 16, index.symbols, np.uint16)
    perturbed = [
        perturb_signature(signature, list(positions), rng)
        for positions in combinations(range(index.symbols), index.radius)
    ]
    keys = index.keys(
        pa.array([symbols.tobytes() for symbols in (signature, *perturbed)])
    )
    assert (keys == keys[0]).any(axis=1).all()


def test_clustering_links_only_signatures_within_hamming_radius(spark):
    rng = np.random.default_rng(2)
    index = HammingIndex(3, 4)
    signatures = [np.zeros(index.symbols, np.uint16)]
    for _ in range(150):
        positions = rng.choice(
            index.symbols, index.radius + rng.integers(2), replace=False
        )
        signatures.append(
            perturb_signature(
                signatures[rng.integers(min(len(signatures), 6))], positions, rng
            )
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(signatures), 2)
        if (a != b).sum() <= index.radius
    ]
    nodes = spark.createDataFrame(
        pa.table({"node": range(151), "payload": [s.tobytes() for s in signatures]})
    )
    components = {
        row.node: row.component
        for row in cluster_by_hamming_distance(nodes, index, block_rows=3).collect()
    }
    assert [
        components.get(node, node) for node in range(151)
    ] == brute_force.component_labels(151, edges)


def test_small_blocks_preserve_sparse_and_chained_components(spark):
    chain = [random_text(1, 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    cluster = [
        replace_random_words(random_text(2, 150), seed, 1 + seed % 4)
        for seed in range(60)
    ]
    cluster += [replace_random_words(text, 99, 1) for text in cluster[3::4]]
    texts = np.random.default_rng(3).permutation(chain + cluster).tolist()
    expected = brute_force.near_duplicate_components(texts, 85)
    assert 10 < len({component for _, component in expected}) < 60
    result = mark_near_duplicates(
        make_documents(spark, enumerate(texts)), 0.85, block_rows=8
    )
    assert [row[1:3] for row in collect_sorted(result)] == expected


def test_linking_dense_group_is_linear_when_first_member_is_outlier(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def pairwise_equal(payloads):
        rows_compared.add(len(payloads))
        values = np.array(payloads.to_pylist())
        return values[:, None] == values

    members = spark.range(5000).selectExpr(
        "7L as group", "id as node", "1 as bytes", "binary(string(id < 3)) as payload"
    )
    edges = link_groups(
        members.drop("payload"),
        members.select("node", "payload"),
        pairwise_equal,
        block_rows=50,
    ).collect()
    assert brute_force.component_labels(5000, edges) == [0] * 3 + [3] * 4997
    assert rows_compared.value < 2.2 * 5000


def test_link_groups_matches_all_pairs_components_at_any_density(spark):
    rng, count = np.random.default_rng(4), 900
    group = np.sqrt(np.arange(count)).astype(int)
    adjacency = np.triu(
        rng.random((count, count)) < np.array([0.005, 0.03, 0.1, 0.6])[group % 4], 1
    )
    adjacency |= adjacency.T

    def pairwise_similar(payloads):
        nodes = [int(payload) for payload in payloads.to_pylist()]
        return adjacency[np.ix_(nodes, nodes)]

    members = spark.range(count).selectExpr(
        "bigint(sqrt(id)) as group", "id as node", "1 as bytes"
    )
    edges = link_groups(
        members,
        members.selectExpr("node", "binary(string(node)) as payload"),
        pairwise_similar,
        block_rows=4,
    )
    all_pairs = np.argwhere(adjacency & (group[:, None] == group))
    assert brute_force.component_labels(
        count, edges.collect()
    ) == brute_force.component_labels(count, all_pairs)


def test_near_dedup_handles_edge_cases_and_threshold_boundary(spark):
    words = random_text(4, 104).split()
    other_words = random_text(5, 104).split()
    long_text = random_text(6, 300_000)
    rows = [
        (None, "two Words"),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "TWO\x0bwords"),
        (4, "TWO\x0bwords"),
    ]
    rows += [(5, "two words too"), (6, "É"), (7, "é"), (8, "a " * 9), (9, "a " * 5)]
    rows += [(10, long_text), (11, replace_random_words(long_text, 1, 50))]
    rows += [
        (12, " ".join(words)),
        (13, " ".join(words[:89])),
        (14, " ".join(other_words)),
        (15, " ".join(other_words[:88])),
    ]
    docs = make_documents(spark, rows)
    components = [4, 1, 2, 3, 4, 4, 5, 6, 7, 8, 8, 10, 10, 12, 12, 14, 15]
    assert collect_sorted(mark_near_duplicates(docs, 0.85)) == [
        (
            doc_id,
            len(brute_force.shingles(brute_force.words(text))),
            component,
            doc_id == component,
        )
        for (doc_id, text), component in zip(rows, components)
    ]
    assert collect_sorted(drop_near_duplicates(docs, 0.85)) == [
        row for row in collect_sorted(docs.distinct()) if row.doc_id in components
    ]


def test_empty_table_returns_no_components(spark):
    assert mark_near_duplicates(make_documents(spark, [])).collect() == []


def test_near_copies(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        (size, docs["doc_id"][root])
        for size, root in brute_force.near_duplicate_components(docs["text"], 85)
    ]
    assert [
        row[1:3] for row in collect_sorted(queries.near_copies(spark, sample_dir))
    ] == expected
