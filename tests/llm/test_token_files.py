"""Test the block-wise separator scan against a reference that splits whole token files."""

import numpy as np
import pytest

from quotemill.llm.token_files import END_OF_TEXT, count_tokens, write_token_files
from tests.llm.support import collect_sorted, make_documents, random_text

SEPARATOR = 256


def split(file_name, tokens):
    start, rows = 0, []
    for offset, token in enumerate(tokens):
        if token == SEPARATOR:
            rows.append((file_name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(file_name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(("block_tokens", "token_bytes"), [(1, 2), (7, 4), (10_000, 2)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, block_tokens, token_bytes
):
    files = {
        "mixed.bin": np.random.default_rng(1)
        .choice([SEPARATOR, 0, 1, 1, 2, 3], 300)
        .tolist(),
        "one long.bin": [5] * 99 + [SEPARATOR],
        "unterminated.bin": [SEPARATOR, SEPARATOR] + [5] * 20,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + b"\0"
        )
    counts_df = count_tokens(spark, str(tmp_path), SEPARATOR, token_bytes, block_tokens)
    assert sorted(counts_df.collect()) == sorted(
        row for name, tokens in files.items() for row in split(name, tokens)
    )


def test_written_token_counts_match_tokenizer(spark, tmp_path, vocabulary, tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 50_000)),
    ]
    separator = vocabulary.special[END_OF_TEXT]
    index_df = write_token_files(
        make_documents(spark, [*rows, (5, "<|endoftext|>")]),
        str(tmp_path),
        vocabulary,
        separator,
    )
    counts_df = count_tokens(spark, str(tmp_path), separator, block_tokens=4096).join(
        index_df, ["file", "ordinal"], "full"
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]
    assert collect_sorted(counts_df.select("doc_id", "n_tokens")) == [*expected, (5, 7)]
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, rows), str(tmp_path), vocabulary, separator
        )


def test_empty_input_produces_no_counts(spark, tmp_path, vocabulary):
    assert (
        write_token_files(
            make_documents(spark, []), str(tmp_path / "new"), vocabulary, SEPARATOR
        ).collect()
        == []
    )
    assert count_tokens(spark, str(tmp_path / "new"), SEPARATOR).collect() == []
