"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby


def words(text):
    return (text or "").encode().lower().split()


def removed_spans(texts, window):
    """For each text, yield the maximal byte spans covered by repeated windows and the bytes that remain."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                covered[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", covered)]
        yield spans, bytes(
            byte for byte, is_covered in zip(text, covered) if not is_covered
        )


def _digits(value):
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(_digits(value)) <= 15),
}


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def _bit_contexts(text, depth):
    padded = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for i in range(depth, len(padded)):
        bits = f"{padded[i]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[i - depth : i][::-1], int(bits[bit_index])


def context_tree_scorer(train_texts, depth):
    """Return a function that computes a text's log10 probability using context-tree weighting.

    A bit's probability is the ratio of the root's weighted probability with and without that bit added.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in train_texts:
        for prefix, context, bit in _bit_contexts(text, depth):
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += 1
                children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def log_weighted(prefix, node, added=None):
        zeros, ones = (
            n + (added is not None and added[1] == bit)
            for bit, n in enumerate(counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt
        on_path = {added[0][: len(node) + 1]} if added else set()
        log_split = sum(
            log_weighted(prefix, c, added if c in on_path else None)
            for c in children[prefix, node] | on_path
        )
        return (
            max(log_kt, log_split)
            + math.log1p(math.exp(-abs(log_kt - log_split)))
            - math.log(2)
        )

    def score(text):
        steps = _bit_contexts(text, depth)
        return sum(
            log_weighted(p, b"", (c, bit)) - log_weighted(p, b"") for p, c, bit in steps
        ) / math.log(10)

    return score


def shingles(tokens, width=5):
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def component_labels(count, edges):
    parent = list(range(count))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return [find(node) for node in range(count)]


def near_duplicate_components(texts, threshold_pct):
    """Return each text's shingle count and the lowest text index in its connected component."""
    shingle_sets = [shingles(words(text)) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)) > 0
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return list(zip(map(len, shingle_sets), component_labels(len(shingle_sets), edges)))


def _alphanumeric_tokens(text):
    return [
        "".join(run)
        for is_word, run in groupby((text or "").lower(), str.isalnum)
        if is_word
    ]


def contamination_scores(texts, items, threshold):
    """Map (text index, item index) to the best weighted similarity of any item-sized window, if >= threshold."""
    item_tokens = [_alphanumeric_tokens(item) for item in items]
    item_sets = [frozenset(shingles(tokens)) for tokens in item_tokens]
    weights = {
        s: 1 / (1 + math.log(n))
        for s, n in Counter(s for item_set in set(item_sets) for s in item_set).items()
    }
    scores = {}
    for text_idx, tokens in enumerate(map(_alphanumeric_tokens, texts)):
        text_shingles = shingles(tokens)
        for item_idx, item_set in enumerate(item_sets):
            if item_set & text_shingles:
                windows = (
                    shingles(tokens[i : i + len(item_tokens[item_idx])])
                    for i in range(max(len(tokens) - 4, 1))
                )
                total = sum(map(weights.get, item_set))
                best = max(
                    sum(map(weights.get, w & item_set)) / (total + len(w - item_set))
                    for w in windows
                )
                if best >= threshold:
                    scores[text_idx, item_idx] = best
    return scores
