"""PII detection and redaction using boosted trees over candidate spans.

Strict patterns produce base spans, which are always accepted. High-recall patterns then generate
candidate spans, which the trees score on format and context. Candidates whose calibrated
probability meets the threshold for their kind are added in descending order of probability.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.errors import NoTrainingRowsError
from farebox.llm import arrays, batches, boosting
from farebox.llm.batches import Columns
from farebox.llm.pii_examples import generate_synthetic_examples
from farebox.llm.pii_patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)
from farebox.llm.training import (
    SampleLimits,
    collect_bounded_sample,
    fit_logistic_weights,
    sample_keys,
)

_SCHEMA = "spans array<struct<kind string, start long, end long, base boolean>>, redacted string"
# Minimum intersection over union with a ground-truth span of the same kind for a positive label.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling parameters (slope, intercept) and per-kind thresholds."""

    trees: list[boosting.Tree]
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return arrays.sigmoid(
            slope * boosting.predict_margins(self.trees, features) + intercept
        )


def train_detector(
    annotated_docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    target_precision: float = 0.98,
) -> PiiDetector:
    """Train a detector on documents annotated with ground-truth `spans` (kind, start, end).

    Uses a sample capped by `limits`. Raises `NoTrainingRowsError` if it has no candidate spans to
    train on.
    """
    training_docs = annotated_docs.select("doc_id", "text", "spans")
    sample = collect_bounded_sample(
        training_docs, sample_keys(training_docs, "doc_id", limits.rows), limits
    )
    examples = (
        (
            row["text"] or "",
            [Span(*map(span.get, Span._fields)) for span in row["spans"] or []],
        )
        for row in sample.to_pylist()
    )
    return fit_detector(examples, target_precision)


def bootstrap_detector(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(rows=300, text_bytes=2 * 1024 * 1024),
    examples: int = 8000,
    target_precision: float = 0.98,
) -> PiiDetector:
    """Train without annotations by injecting synthetic PII into a sample capped by `limits`."""
    training_docs = docs.select("doc_id", "text")
    sample = collect_bounded_sample(
        training_docs, sample_keys(training_docs, "doc_id", limits.rows), limits
    )
    texts = sample["text"].drop_null().to_pylist()
    return fit_detector(generate_synthetic_examples(texts, examples), target_precision)


def fit_detector(
    examples: Iterable[tuple[str, list[Span]]], target_precision: float
) -> PiiDetector:
    """Fit the trees on two thirds of the texts, then calibrate and tune thresholds on the rest.

    Each kind gets the lowest threshold of at least 0.5 that achieves `target_precision`.
    """
    candidate_rows = [
        (
            extract_span_features(text, span),
            _matches_ground_truth(span, true_spans),
            span.kind,
            index % 3 == 2,
        )
        for index, (text, true_spans) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if all(row[-1] for row in candidate_rows):
        raise NoTrainingRowsError
    features, labels, kinds, held_out = map(np.array, zip(*candidate_rows, strict=True))
    trees = boosting.fit_boosted_trees(features[~held_out], labels[~held_out])
    margins = np.column_stack(
        [boosting.predict_margins(trees, features), np.ones(len(labels))]
    )
    calibration = fit_logistic_weights(
        margins[held_out], labels[held_out], np.array([1.0, 0.0]), 1e-3
    )
    probabilities = arrays.sigmoid(margins @ calibration)

    def select_threshold(kind: str) -> float:
        for threshold in np.arange(50, 100) / 100:
            accepted_labels = labels[
                held_out & (kinds == kind) & (probabilities >= threshold)
            ]
            if accepted_labels.sum() >= target_precision * len(accepted_labels):
                return float(threshold)
        return 1.0

    return PiiDetector(
        trees, calibration, {kind: select_threshold(kind) for kind in KINDS}
    )


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `spans` and `redacted`, the text with each span replaced by a placeholder like `[EMAIL]`.

    Spans use end-exclusive code point offsets and are sorted by kind (in `KINDS` order), then by
    start. `base` flags strict pattern matches. Overlapping spans share one placeholder. A null text
    has no spans and stays null. Runs in a single pass without a shuffle.
    """
    return batches.with_batch_columns(
        docs, ["text"], lambda text: scan_batch(text, detector), _SCHEMA
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in `text` with placeholders, preserving all rows and columns."""
    redacted_docs = batches.with_batch_columns(
        docs,
        ["text"],
        lambda text: {"text": scan_batch(text, detector)["redacted"]},
        "text string",
    )
    return redacted_docs.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def scan_batch(text: pa.Array, detector: PiiDetector) -> Columns:
    """Compute the `detect_pii` output columns for a batch of texts."""
    texts = text.to_pylist()
    rows_to_scan = pc.indices_nonzero(
        pc.match_substring_regex(text, PREFILTER_PATTERN)
    ).to_pylist()
    candidates = [
        (row, span) for row in rows_to_scan for span in find_candidate_spans(texts[row])
    ]
    accepted_by_row = {row: [] for row in rows_to_scan}
    if candidates:
        features = [
            np.array(extract_span_features(texts[row], span), float)
            for row, span in candidates
        ]
        probabilities = detector.probabilities(np.array(features))
        for index in np.argsort(-probabilities, kind="stable"):
            row, span = candidates[index]
            if probabilities[index] >= detector.thresholds[span.kind]:
                accepted_by_row[row].append(span)

    spans = [[] for _ in texts]
    for row in rows_to_scan:
        base_spans = find_base_spans(texts[row])
        model_spans = _drop_covered_spans(
            base_spans, accepted_by_row[row], len(texts[row])
        )
        tagged_spans = [(*span, True) for span in base_spans] + [
            (*span, False) for span in model_spans
        ]
        spans[row] = sorted(
            tagged_spans, key=lambda span: (KINDS.index(span[0]), span[1:])
        )
        texts[row] = _redact_spans(texts[row], base_spans + model_spans)
    return {"spans": spans, "redacted": texts}


def _matches_ground_truth(span: Span, true_spans: list[Span]) -> bool:
    def compute_iou(other: Span) -> float:
        starts = (span.start, other.start)
        ends = (span.end, other.end)
        return (min(ends) - max(starts)) / (max(ends) - min(starts))

    return any(
        other.kind == span.kind and compute_iou(other) >= _MIN_OVERLAP
        for other in true_spans
    )


def _drop_covered_spans(
    base_spans: list[Span], ranked_candidates: list[Span], text_length: int
) -> list[Span]:
    """Drop candidates that are fully covered by base spans and higher-probability candidates."""
    covered = np.zeros(text_length, bool)
    selected_spans = []
    for span in base_spans:
        covered[span.start : span.end] = True
    for span in ranked_candidates:
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            selected_spans.append(span)
    return selected_spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
