"""Test speculative BPE against the tokenizers library and standard BPE merging."""

from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import bpe, queries
from quotemill.llm.buffers import flatten_bytes
from quotemill.llm.vocabulary import Vocabulary
from tests.llm.support import (
    collect_sorted,
    make_documents,
    random_text,
    sha256,
    read_table_rows,
)
from tests.support import get_plan_operators

TEXT_FRAGMENTS = [
    *"'stremvldS a1.!\n\t\xa0\x85\x1c\u3000é日😀²",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "\0",
    "e\u0301",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    (batch,) = bpe.make_batch_encoder(vocabulary)(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    assert batch["ids"].to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def assert_rejects_only_invalid_proposals(vocabulary, words):
    proposed, rejected = bpe.encode_greedy(vocabulary, pa.array(words))
    invalid = [
        n
        for n, ids in enumerate(proposed.to_pylist())
        if tuple(ids) != vocabulary.merge(words[n])
    ]
    assert rejected.tolist() == invalid
    return len(invalid)


def assert_merge_implementations_agree(vocabulary, words):
    data, offsets = flatten_bytes(pa.array(words))
    token_ids = vocabulary.merge_side_by_side(data, offsets)
    merged = [
        tuple(token for token in token_ids[start:end] if token >= 0)
        for start, end in pairwise(offsets)
    ]
    assert merged == [vocabulary.merge(word) for word in words]


def test_batch_merge_matches_per_word_merge(vocabulary):
    runs = [letter * length for letter in (b"=", b"a", b" ") for length in range(1, 70)]
    assert_merge_implementations_agree(
        vocabulary, random_text(1, 3000).encode().split() + runs
    )


def test_verification_rejects_only_invalid_greedy_encodings(vocabulary):
    words = [f" {word}".encode() for word in random_text(1, 3000).split()] + [
        b"=" * n for n in range(1, 600, 7)
    ]
    assert 0 < assert_rejects_only_invalid_proposals(vocabulary, words) < len(words)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_verification_and_merging_handle_arbitrary_and_unreachable_merges(choices):
    tokens = [bytes([byte]) for byte in range(256)]
    candidate_ids = list(b"ab")
    merges = []
    for first, second in choices:
        left = candidate_ids[first % len(candidate_ids)]
        right = candidate_ids[second % len(candidate_ids)]
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            candidate_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
    words = [
        bytes(word) for length in range(1, 9) for word in product(b"ab", repeat=length)
    ]
    vocabulary = Vocabulary(tokens, merges, {})
    assert_rejects_only_invalid_proposals(vocabulary, words)
    assert_merge_implementations_agree(vocabulary, words)


def test_encode_and_decode_handle_edge_cases(spark, vocabulary, tokenizer):
    long_texts = [random_text(2, 400_000), "ab" * 30_000, " " * 20_000]
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a<|endo"),
        (5, "ftext|>"),
    ]
    rows += enumerate(long_texts, 6)
    encoded = bpe.encode(make_documents(spark, rows), vocabulary)
    assert [row.ids for row in collect_sorted(encoded)] == [
        tokenizer.encode(text or "").ids for _, text in rows
    ]
    assert collect_sorted(bpe.decode(encoded, vocabulary)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.encode_and_decode(make_documents(spark, []), vocabulary).collect() == []


def test_decoding_malformed_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    ids = [tokenizer.encode("😀").ids[0], 64, 50256, 99_999]
    tokens = spark.createDataFrame(
        [(1, ids), (2, None), (3, [None, -1])], "doc_id long, ids array<int>"
    )
    expected = [(1, tokenizer.decode(ids, skip_special_tokens=False)), (2, ""), (3, "")]
    assert collect_sorted(bpe.decode(tokens, vocabulary)) == expected


def test_load_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(tokenizer_dir / "word_bpe_49k.json"))


def test_token_digests(spark, sample_dir, tokenizer):
    docs = read_table_rows(sample_dir, "documents")
    result = queries.token_digests(spark, sample_dir)
    encoded = zip(docs["doc_id"], tokenizer.encode_batch(docs["text"]), docs["text"])
    assert collect_sorted(result) == [
        (n, len(e.ids), sha256(",".join(map(str, e.ids))), sha256(text))
        for n, e, text in encoded
    ]
    assert "Exchange" not in get_plan_operators(result)
