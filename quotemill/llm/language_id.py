"""Span-level language identification for mixed-language text.

A word's script restricts its candidates to the languages written in that script. Naive Bayes over character
n-grams scores the word for each candidate. Viterbi decoding then labels all words of a text, with a penalty for
each language switch so that a single foreign-looking word does not split a span.

Training counts every word of every labelled text. Counts are pre-aggregated per task and then summed by Spark.
Model size is bounded by `max_languages` times a fixed number of hash buckets, regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from quotemill.llm.buffers import (
    CHUNK_BYTES,
    binary_array,
    chunks,
    flatten_bytes,
    flatten_code_points,
    list_array,
    lengths_to_offsets,
    find_true_runs,
)
from quotemill.llm.corpus import save_checkpoint, sanitized_text
from quotemill.llm.viterbi import decode_spans
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

UNDETERMINED = "und"
# Supported Unicode scripts. A mixed-script word is assigned to whichever of its scripts is listed last.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Ethiopic Khmer Han Hiragana Katakana Hangul"
).split()
_CLASSES = (
    r"\p{M}",
    r"\p{L}",
    *(rf"[^\P{{Script={script}}}\P{{L}}]" for script in SCRIPTS),
)
_MARK = 1
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_CELLS = _BUCKETS + len(_CLASSES) + 1
# A language is a candidate for a script if more than this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Word scores are log-likelihoods quantized to 1/16 nat. Each word's penalty against a candidate is capped.
_UNITS_PER_NAT = 16
_MAX_NATS_PER_WORD = 8
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


def _script_classes() -> np.ndarray:
    """Map each code point to the 1-based index of its last matching character class, or 0 if none matches."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(characters), np.uint8)
    for class_id, pattern in enumerate(_CLASSES, 1):
        for match in regex.finditer(f"{pattern}+", characters):
            classes[match.start() : match.end()] = class_id
    return classes


class _WordFeatures:
    """Lowercased words from a batch of texts, with script and n-gram features for each distinct word."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        code_points, self.text_offsets = flatten_code_points(pc.utf8_lower(texts))
        is_word_char = classes[code_points] > 0
        starts, ends = find_true_runs(is_word_char, self.text_offsets)
        words = binary_array(
            code_points[is_word_char], 4 * lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        letters, byte_offsets = flatten_bytes(words.dictionary)
        self._letters = letters.view(np.uint32)
        self.letter_offsets = byte_offsets // 4
        self.scripts = np.maximum.reduceat(
            classes[self._letters], self.letter_offsets[:-1]
        )
        word_ids = words.indices.to_numpy()
        has_letter = self.scripts[word_ids] > _MARK
        self.which = word_ids[has_letter]
        self.starts = starts[has_letter]
        self.ends = ends[has_letter]

    def buckets(self) -> Iterator[np.ndarray]:
        """Yield the unigram, bigram and trigram hash buckets for each letter of the distinct words."""
        prev_letters = np.roll(self._letters, 1)
        next_letters = np.roll(self._letters, -1)
        prev_letters[self.letter_offsets[:-1]] = next_letters[
            self.letter_offsets[1:] - 1
        ] = 0
        hashed = np.uint32(0)
        for letters in (self._letters, prev_letters, next_letters):
            hashed = ((hashed ^ hashed >> 15) + letters) * np.uint32(0x9E3779B1)
            yield hashed >> (32 - _BUCKET_BITS)

    def counts(self) -> np.ndarray:
        """Return the n-gram count per bucket, followed by the word count per script."""
        word_counts = np.bincount(self.which, minlength=len(self.scripts))
        letter_weights = np.repeat(word_counts, np.diff(self.letter_offsets))
        ngram_counts = sum(
            np.bincount(buckets, letter_weights, _BUCKETS) for buckets in self.buckets()
        )
        return np.append(
            ngram_counts, np.bincount(self.scripts, word_counts, _CELLS - _BUCKETS)
        ).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: `languages` (most frequent first), `weights` by bucket and language, `candidates` by script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    classes: np.ndarray

    def _word_scores(self, words: _WordFeatures, penalty: int) -> np.ndarray:
        """Return a word-by-language score matrix, with a final column for the undetermined label."""
        letter_scores = (
            sum(self.weights.take(buckets, axis=0) for buckets in words.buckets()) / 3
        )
        candidates = self.candidates[words.scripts]
        log_likelihoods = np.add.reduceat(letter_scores, words.letter_offsets[:-1])
        gap_to_best = (
            log_likelihoods.max(
                axis=1, where=candidates, initial=-np.inf, keepdims=True
            )
            - log_likelihoods
        )
        scores = np.pad(
            np.rint(-_UNITS_PER_NAT * np.clip(gap_to_best, 0, _MAX_NATS_PER_WORD)),
            ((0, 0), (0, 1)),
        )
        is_allowed = np.column_stack([candidates, ~candidates.any(axis=1)])
        return (
            np.where(is_allowed, scores, -2 * penalty - 1)
            .astype(np.int32)
            .take(words.which, axis=0)
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return each text's dominant language, the fraction of letters in that language, and the language spans."""
        words = _WordFeatures(texts, self.classes)
        penalty = max(1, int(switch_penalty * _UNITS_PER_NAT))
        word_offsets = np.searchsorted(words.starts, words.text_offsets)
        text_idx, start, end, label = decode_spans(
            self._word_scores(words, penalty), word_offsets, penalty
        )
        names = pa.array([*self.languages, UNDETERMINED])
        undetermined_idx = len(self.languages)
        cumulative_letters = lengths_to_offsets(words.ends - words.starts)
        letter_counts = np.zeros((len(texts), len(names)))
        np.add.at(
            letter_counts,
            (text_idx, label),
            cumulative_letters[end] - cumulative_letters[start],
        )
        total_letters = letter_counts.sum(axis=1)
        letter_counts[:, undetermined_idx] = 0
        offset = words.text_offsets[text_idx]
        spans = pa.StructArray.from_arrays(
            [
                words.starts[start] - offset,
                words.ends[end - 1] - offset,
                names.take(label),
            ],
            ["start", "end", "lang"],
        )
        columns = [
            names.take(
                np.where(
                    total_letters > 0, letter_counts.argmax(axis=1), undetermined_idx
                )
            ),
            letter_counts.max(axis=1) / np.maximum(total_letters, 1),
            list_array(spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])


def train(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows where `lang` is null."""
    classes = _script_classes()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_CELLS, np.int64))
        for chunk in chunks(batches):
            for lang in chunk["lang"].unique():
                totals[lang.as_py()] += _WordFeatures(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), classes
                ).counts()
        for lang, total in totals.items():
            cells = np.union1d(np.flatnonzero(total), [0])
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(cells)), "cell": cells, "n": total[cells]}
            )

    labelled = docs.select(col("lang").cast("string"), sanitized_text()).filter(
        col("lang").isNotNull()
    )
    partial_counts = labelled.mapInArrow(
        count_features, "lang string, cell long, n long"
    )
    feature_counts = save_checkpoint(
        partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    )
    language_totals = (
        feature_counts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "lang")
    )
    languages = [row.lang for row in language_totals.take(max_languages + 1)]
    if len(languages) > max_languages:
        raise ValueError(
            f"The labels name more than max_languages={max_languages} languages"
        )
    table = feature_counts.toArrow()
    counts = np.zeros((_CELLS, len(languages)))
    lang_idx = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[table["cell"].to_numpy(), lang_idx] = table["n"].to_numpy()
    ngram_counts = counts[:_BUCKETS]
    script_counts = counts[_BUCKETS:]
    # Use one smoothing floor for all languages, so unseen n-grams do not favour the one with the least training data.
    weights = np.log(
        ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1) + 0.1 / _BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        languages,
        weights,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
        classes,
    )


def detect_language(model: LanguageModel, switch_penalty: float = 12.0) -> Column:
    """Return a struct for the `text` column: dominant `lang`, its fraction of the letters as `score`, and `spans`.

    Span offsets are in code points and end-exclusive. Each language switch costs `switch_penalty` nats. Words in
    a script that no trained language uses form `und` spans. Texts with only such words, and ties, resolve to the
    most frequent language. Null texts and texts without letters are `und` with score 0, as is every text if the
    model has no languages.
    """
    chunk_bytes = 4 * CHUNK_BYTES // max(len(model.languages), 4)

    @arrow_udf(_RESULT_SCHEMA)
    def identify_language(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays(
            [model.label(chunk["text"], switch_penalty) for chunk in text_chunks]
        )

    return identify_language(sanitized_text())


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where a single trained language accounts for at least `min_score` of the letters.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return docs.filter(
        detect_language(model)["score"] >= max(min_score, np.finfo(float).tiny.item())
    )
