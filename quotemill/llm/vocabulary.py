"""A byte-level BPE vocabulary optimized for vectorized encoding."""

from __future__ import annotations

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

DEFAULT_FILE = "byte_bpe_50k.json"
# Vocabulary files store these bytes unescaped; all others are mapped to U+0100, U+0101 and so on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_NO_MERGE_RANK = np.iinfo(np.int64).max


class Vocabulary:
    """A BPE vocabulary of `tokens` by id, `merges` as (left, right, merged) ids by rank, and `special` token ids."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int, int]],
        special: dict[bytes, int],
    ):
        self.tokens = pa.array(tokens, pa.binary())
        self.special = special
        self._lengths = np.array([len(token) for token in tokens])
        self._byte_ids = [tokens.index(bytes([byte])) for byte in range(256)]
        self._merges = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._left << 32 | self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(len(tokens), -1)
        self._made_at[self._merged] = ranks
        max_part_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, which comes after the merges of its parts"
            )
        # A token is a candidate for greedy matching only if BPE on its own bytes reproduces it.
        reachable_ids = set(self._byte_ids)
        for (left, right, token), can_merge in zip(
            merges, self._stay_apart(self._left, self._right, ranks)
        ):
            if can_merge and left in reachable_ids and right in reachable_ids:
                reachable_ids.add(token)
        self._edges, self._node_tokens = _build_trie(
            {tokens[token]: token for token in reachable_ids}
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a `tokenizers` JSON file. Defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        byte_decoder = {
            0x100 + i: byte
            for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
        }
        ids = config["model"]["vocab"]
        special = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        tokens = {i: content for content, i in special.items()}
        tokens |= {
            i: text.translate(byte_decoder).encode("latin-1")
            for text, i in ids.items()
            if i not in tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], merges, special
        )

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize each byte range by greedy longest match. Returns the token id starting at each byte, or -1."""
        token_ids = np.full(len(data), -1)
        while len(starts):
            start = starts
            pos = starts
            end = ends
            node = np.zeros(len(starts), np.int64)
            while len(start):
                node = self._edges.get_indexer(node << 8 | data[pos]) + 1
                token = self._node_tokens[node]
                token_ids[start[token >= 0]] = token[token >= 0]
                active = np.flatnonzero((node > 0) & (pos + 1 < end))
                start = start[active]
                pos = pos[active] + 1
                end = end[active]
                node = node[active]
            starts = starts + self._lengths[token_ids[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return token_ids

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE on each token pair's concatenated bytes yields the same two tokens."""
        codes, pairs = pd.factorize(left << 32 | right)
        return self._stay_apart(
            pairs >> 32, pairs & 0xFFFFFFFF, np.full(len(pairs), len(self._pairs))
        )[codes]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by a merge ranked below `rank_limit`.

        The merges that produced the tokens are undone in reverse order. At each step, the two parts at the
        boundary must not have a merge that would have been applied first. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            rank = self._pairs.get_indexer(left << 32 | right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            is_compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def merge_side_by_side(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run a vectorized `merge` over non-empty words. Returns the token id starting at each byte, or -1.

        Each pass applies one merge per word, so this is only efficient for short words.
        """
        token_ids = np.array(self._byte_ids)[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        # Merge priority of the pair starting at each byte: lowest rank first, then lowest position.
        priority = np.full(len(data), _NO_MERGE_RANK)
        prev_pos = np.empty(len(data), np.int64)
        changed = np.arange(len(data))
        while len(changed):
            priority[changed] = _NO_MERGE_RANK
            ends = changed + self._lengths[token_ids[changed]]
            left = changed[~is_boundary[ends]]
            right = ends[~is_boundary[ends]]
            prev_pos[right] = left
            rank = self._pairs.get_indexer(token_ids[left] << 32 | token_ids[right])
            priority[left] = np.where(rank >= 0, rank << 32 | left, _NO_MERGE_RANK)
            next_merges = np.minimum.reduceat(priority, offsets[:-1])
            rank, pos = np.divmod(next_merges[next_merges < _NO_MERGE_RANK], 1 << 32)
            right_pos = pos + self._lengths[token_ids[pos]]
            token_ids[pos], token_ids[right_pos], priority[right_pos] = (
                self._merged[rank],
                -1,
                _NO_MERGE_RANK,
            )
            changed = np.append(pos, prev_pos[pos[~is_boundary[pos]]])
        return token_ids

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Encode one word with exact BPE, always merging the lowest-ranked pair (the leftmost on ties)."""
        get_merge = self._merges.get
        ids = [None, *map(self._byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (candidate, i)
            for i, candidate in enumerate(map(get_merge, zip(ids, ids[1:])))
            if candidate
        ]
        heapq.heapify(heap)
        while heap:
            queued_merge, i = heapq.heappop(heap)
            right_pos = next_pos[i]
            if get_merge((ids[i], ids[right_pos])) is not queued_merge:
                continue
            ids[i], ids[right_pos] = queued_merge[1], None
            before, after = prev_pos[i], next_pos[right_pos]
            next_pos[i], prev_pos[after] = after, i
            if candidate := get_merge((ids[before], ids[i])):
                heapq.heappush(heap, (candidate, before))
            if candidate := get_merge((ids[i], ids[after])):
                heapq.heappush(heap, (candidate, i))
        return tuple([token for token in ids if token is not None])


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and not any(
            added[flag]
            for added in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_trie(token_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its edges and each node's token id (-1 if none).

    Edges are encoded as `parent << 8 | byte`, and edge i leads to node i + 1.
    """
    edges: dict[int, int] = {}
    terminal_nodes = []
    for token in token_to_id:
        node = 0
        for byte in token:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        terminal_nodes.append(node)
    node_tokens = np.full(len(edges) + 1, -1)
    node_tokens[terminal_nodes] = list(token_to_id.values())
    return pd.Index(list(edges)), node_tokens
