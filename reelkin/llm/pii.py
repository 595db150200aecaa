"""Detect and redact PII using only built-in Spark functions and without a shuffle.

Four rules match the standard formats, and their findings are always kept:

``email``  a local part, ``@`` and a domain containing a dot
``ip``     four dot-separated numbers of at most 255
``card``   14 to 19 digits that pass the Luhn check, optionally separated by spaces or hyphens
``phone``  ``+`` and 10 to 15 digits

In addition, generators produce candidate spans of these and other kinds. Boosted trees score each
candidate, and those whose probability reaches the threshold for their kind are added.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from reelkin.llm.boosting import BoostedTrees, fit_trees
from reelkin.llm.corpus import let, text_or_empty, with_text
from reelkin.llm.pii_candidates import (
    PII_KINDS,
    candidates,
    extract_digits,
    has_only_octets,
    passes_luhn,
)
from reelkin.llm.spans import find_spans, replace_spans, prefix_scan

RULE_KINDS = PII_KINDS[:4]

# The possessive quantifiers and start-of-run anchors do not change what matches. They prevent
# quadratic backtracking and stack overflows on long runs of digits or letters.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = "[0-9](?:[ -]?[0-9]){13,}+"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score candidates, with a probability threshold per ``PII_KINDS`` entry."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def fit_pii_model(
    labelled: DataFrame, min_precision: float = 0.97, max_candidates: int = 50_000
) -> PiiModel:
    """Fit the model on texts whose ``pii`` column lists the kind, start and end of each PII span.

    A candidate is a positive example if it exactly matches a labelled span. At most
    ``max_candidates`` candidates are sampled by hash. Candidates from a third of the texts are held
    out to calibrate the probabilities and to select, per kind, the lowest threshold that meets
    ``min_precision``. Kinds with no such threshold, e.g. on empty input, are detected by rules only.
    """

    def matches_candidate(span: Column) -> Column:
        kind = lit(list(PII_KINDS))[col("kind")]
        return (
            (span.kind == kind)
            & (span.start == col("start"))
            & (span.end == col("end"))
        )

    candidates_df = labelled.select(
        xxhash64("text").alias("draw"), "pii", inline(candidates(text_or_empty()))
    )
    examples = candidates_df.select(
        xxhash64("draw", "kind", "start", "end").alias("order"),
        (col("draw") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        exists("pii", matches_candidate).eqNullSafe(True).alias("is_right"),
        "kind",
        "features",
    )
    rows = examples.orderBy("order", "is_right").take(max_candidates)
    if not rows:
        return PiiModel(BoostedTrees((0.0,)), (math.inf,) * len(PII_KINDS))

    _, held_out, labels, kinds, features = map(np.array, zip(*rows))
    trees = fit_trees(features[~held_out], labels[~held_out])
    trees = trees.calibrated(features[held_out], labels[held_out])
    probabilities = trees.probabilities(features)
    holdout_masks = (held_out & (kinds == kind) for kind in range(len(PII_KINDS)))
    return PiiModel(
        trees,
        tuple(
            _select_threshold(probabilities[mask], labels[mask], min_precision)
            for mask in holdout_masks
        ),
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` array of findings, each with kind, start, end, by_rule and probability.

    Findings are sorted by start and kind. Offsets are zero-based code points, and the end is
    exclusive. Matches of a single rule are leftmost and never overlap. A candidate contained in
    another finding is dropped; among identical spans, a rule match takes precedence, then the
    higher probability. Null and empty texts have no findings, and long texts are scanned in full.
    All rows, including duplicates, and all columns are preserved, except that an existing ``pii``
    column is replaced. Empty input returns no rows.
    """

    def score_candidate(candidate: Column) -> Column:
        return _make_finding(
            candidate.kind,
            candidate,
            False,
            model.trees.probability(candidate.features),
        )

    def meets_threshold(span: Column) -> Column:
        return span.probability >= lit(list(model.thresholds))[span.kind]

    accepted = F.filter(
        transform(candidates(text_or_empty()), score_candidate), meets_threshold
    )
    return docs.withColumn(
        "pii", _resolve_overlaps(concat(_find_rule_matches(text_or_empty()), accepted))
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each finding with a placeholder such as ``[EMAIL]``, merging overlapping findings.

    All rows and columns are preserved, and ``n_chars``, if present, is updated to match the text.
    Texts without findings, including nulls, are unchanged.
    """

    def format_placeholder(span: Column) -> Column:
        return format_string("[%s]", upper(span.kind))

    with_pii = find_pii(docs.select("text", struct("*").alias("doc")), model)
    redacted = when(
        size("pii") > 0, replace_spans(with_pii.text, with_pii.pii, format_placeholder)
    )
    return with_text(with_pii, coalesce(redacted, with_pii.text))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.5 to 0.99 that meets ``min_precision``, else infinity."""
    for threshold in np.linspace(0.5, 0.99, 50):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return math.inf


def _make_finding(
    kind: Column, span: Column, by_rule: bool, probability: Column
) -> Column:
    return struct(
        kind.alias("kind"),
        span.start.alias("start"),
        span.end.alias("end"),
        lit(by_rule).alias("by_rule"),
        probability.alias("probability"),
    )


def _find_rule_matches(text: Column) -> Column:
    def is_card(value: Column) -> Column:
        return let(
            extract_digits(value), lambda d: length(d).between(14, 19) & passes_luhn(d)
        )

    def is_phone(value: Column) -> Column:
        return length(extract_digits(value)).between(10, 15)

    def apply_rule(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid_matches = F.filter(
            find_spans(text, pattern), lambda match: is_valid(match.value)
        )
        kind_index = lit(PII_KINDS.index(kind))
        return transform(
            valid_matches,
            lambda match: _make_finding(kind_index, match, True, lit(1.0)),
        )

    numeric_findings = concat(
        apply_rule("ip", _IP_PATTERN, has_only_octets),
        apply_rule("card", _CARD_PATTERN, is_card),
        apply_rule("phone", _PHONE_PATTERN, is_phone),
    )
    return concat(
        when(
            text.contains("@"), apply_rule("email", _EMAIL_PATTERN, isnotnull)
        ).otherwise(array()),
        when(text.rlike("[0-9]"), numeric_findings).otherwise(array()),
    )


def _resolve_overlaps(spans: Column) -> Column:
    """Drop candidates contained in other spans, sort the rest and map kind indices to names."""

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span.by_rule | (span.end > running_max_end[i]),
            )

        return let(
            prefix_scan(array_prepend(sorted_spans.end, 0), greatest), filter_by_max_end
        )

    def with_kind_name(span: Column) -> Column:
        return span.withField("kind", lit(list(PII_KINDS))[span.kind])

    widest_first = _sort_spans_by(
        spans, lambda s: [s.start, -s.end, ~s.by_rule, -s.probability]
    )
    resolved = _sort_spans_by(
        let(widest_first, drop_contained), lambda s: [s.start, s.kind, s.end]
    )
    return transform(resolved, with_kind_name)


def _sort_spans_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        spans, lambda span: struct(struct(*key(span)), span.alias("span"))
    )
    return sort_array(keyed).span
