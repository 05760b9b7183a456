"""Detect and redact email addresses, IP addresses, card numbers and phone numbers using only DataFrame functions.

Strict rule matches are always accepted. In the remaining text, permissive patterns generate overlapping
candidates: obfuscated addresses, IPv6, national phone numbers, and card numbers adjacent to other digits. Boosted
trees score each candidate on its format and context, and it is accepted if its calibrated probability meets the
threshold for its kind.

The trees are trained on a bounded sample of labelled candidates and compiled to a SQL expression, so detection is
a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    create_map,
    expr,
    format_string,
    greatest,
    inline,
    lit,
    pmod,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from quotemill.functions.binding import with_pushdown_barrier
from quotemill.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from quotemill.llm.corpus import select_id_and_text, save_checkpoint, sanitized_text
from quotemill.llm.pii_formats import (
    STRICT_RULES,
    CONTEXT_CHARACTERS,
    CANDIDATE_GENERATORS,
    KINDS,
    extract_features,
)
from quotemill.llm.spans import (
    resolve_overlaps,
    find_matches,
    replace_spans,
    with_excerpts,
)

_MASK_CHAR = "█"


@dataclass(frozen=True)
class PiiDetector:
    """A trained PII classifier: boosted trees, Platt scaling coefficients and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability_sql(self, features_sql: str) -> str:
        """Return a SQL expression that computes the calibrated probability from a feature array."""
        return f"1 / (1 + exp(-({self.slope!r}D * ({self.trees.margin_sql(features_sql)}) + {self.intercept!r}D)))"


def _span(kind: Column, bounds: Column) -> Column:
    return struct(
        kind.alias("kind"), bounds["start"].alias("start"), bounds["end"].alias("end")
    )


def _find_certain_spans(kind: str) -> Column:
    pattern, is_valid = STRICT_RULES[kind]
    valid_matches = F.filter(
        find_matches(col("text"), pattern), lambda match: is_valid(match["value"])
    )
    return transform(valid_matches, lambda match: _span(lit(kind), match))


def _generate_candidates(generator: int) -> Column:
    kind, pattern = CANDIDATE_GENERATORS[generator]
    matches = find_matches(col("rest"), pattern)
    return transform(
        matches,
        lambda match: match.withField("kind", lit(kind)).withField(
            "by", lit(generator)
        ),
    )


def _with_candidates(texts: DataFrame) -> DataFrame:
    """Add `certain` (strict rule matches) and `candidates` (`span` and `features` structs from the remaining text)."""

    def build_proposals_with_context(excerpt) -> Column:
        def add_context(match: Column) -> Column:
            left_context = excerpt(
                greatest(match["start"] - CONTEXT_CHARACTERS, lit(0)), match["start"]
            )
            right_context = excerpt(match["end"], match["end"] + CONTEXT_CHARACTERS)
            return match.withField("before", left_context).withField(
                "after", right_context
            )

        return transform("proposals", add_context)

    def build_candidate(match: Column) -> Column:
        features = extract_features(
            match["by"], match["value"], match["before"], match["after"]
        )
        return struct(
            _span(match["kind"], match).alias("span"), features.alias("features")
        )

    masked_text = replace_spans(
        col("text"),
        col("certain"),
        lambda span: repeat(lit(_MASK_CHAR), span["end"] - span["start"]),
    )
    proposals = with_excerpts(
        when(size("proposals") > 0, col("rest")), build_proposals_with_context
    )
    return (
        texts.select(
            "*",
            with_pushdown_barrier(
                concat(*map(_find_certain_spans, KINDS)).alias("certain")
            ),
        )
        .select("*", with_pushdown_barrier(masked_text.alias("rest")))
        .select(
            "*",
            with_pushdown_barrier(
                concat(
                    *map(_generate_candidates, range(len(CANDIDATE_GENERATORS)))
                ).alias("proposals")
            ),
        )
        .select(
            *texts.columns,
            "certain",
            with_pushdown_barrier(
                transform(proposals, build_candidate).alias("candidates")
            ),
        )
    )


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target precision on held-out data, or 1.0 if none does."""
    thresholds = np.unique(np.append(probs[probs > 0.5], 0.5))
    qualifying = (
        t
        for t in thresholds
        if labels[probs >= t].sum() >= target_precision * (probs >= t).sum()
    )
    return float(next(qualifying, 1.0))


def train(
    labelled: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = 50_000,
    num_trees: int = 40,
    depth: int = 4,
) -> PiiDetector:
    """Train a detector on rows of `text` and ground-truth `spans` (structs of `kind`, `start` and `end`).

    At most `max_candidates` candidates are sampled by hash. A quarter of the texts are held out to calibrate the
    probabilities and to select each kind's threshold for `target_precision`.
    """
    true_spans = transform("spans", lambda span: _span(span["kind"], span)).alias(
        "truth"
    )
    texts = save_checkpoint(
        labelled.select(sanitized_text(), true_spans).withColumn(
            "draw", xxhash64("text")
        )
    )
    candidates = _with_candidates(texts).select("draw", "truth", inline("candidates"))
    is_positive = array_contains("truth", col("span")).eqNullSafe(True)
    sample = (
        candidates.orderBy(xxhash64("draw", "span", "features"))
        .select("features", "span.kind", is_positive, pmod("draw", lit(4)) == 0)
        .take(max_candidates)
    )
    if len({row[-1] for row in sample}) < 2:
        raise ValueError("Too few labelled candidates to fit and calibrate a detector")
    features, kinds, labels, held_out = map(np.array, zip(*sample))
    model = BoostedTrees.fit(features[~held_out], labels[~held_out], num_trees, depth)
    margins, kinds, labels = (
        model.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return PiiDetector(model, slope, intercept, thresholds)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return `doc_id`, strict rule matches (`certain`), all detected `spans` and the `redacted` text for each row.

    Spans have a `kind` and `start`/`end` offsets in code points (end exclusive). They are sorted by kind in `KINDS`
    order, then by start. Strict matches of different kinds may overlap; spans added by the classifier never overlap
    another span. Redaction replaces each span with a placeholder for its kind, such as `[EMAIL]`. Null or empty
    text yields no spans and an empty string.
    """
    threshold_cases = " ".join(
        f"when '{kind}' then {threshold!r}D"
        for kind, threshold in detector.thresholds.items()
    )
    meets_threshold = f"{detector.probability_sql('c.features')} >= case c.span.kind {threshold_cases} end"
    predicted_spans = resolve_overlaps(
        expr(f"filter(candidates, c -> {meets_threshold}).span")
    )
    kind_order = create_map(
        *(lit(value) for index, kind in enumerate(KINDS) for value in (kind, index))
    )
    keyed_spans = transform(
        concat("certain", predicted_spans),
        lambda span: struct(kind_order[span["kind"]], span.alias("s")),
    )
    detections = _with_candidates(select_id_and_text(docs)).select(
        "*", with_pushdown_barrier(sort_array(keyed_spans)["s"].alias("spans"))
    )
    redacted = replace_spans(
        col("text"),
        col("spans"),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    return detections.select("doc_id", "certain", "spans", redacted.alias("redacted"))
