"""Train the PII span classifier and apply it to documents."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_text_batches
from tierhouse.llm.corpus import document_id, normalized_text
from tierhouse.llm.logistic import fit_logistic, sigmoid
from tierhouse.llm.personal_data.boosting import BoostedTrees, fit_trees
from tierhouse.llm.personal_data.candidates import (
    PII_TYPES,
    PREFILTER_PATTERN,
    Span,
    find_strict_spans,
    features,
    generate_candidates,
)
from tierhouse.llm.personal_data.examples import (
    AnnotatedText,
    generate_synthetic_examples,
)

_CANDIDATES_PER_BATCH = 4096
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, score: double, is_certain: boolean>>"


class Finding(NamedTuple):
    """A span to redact. Strict rule matches have ``is_certain`` set and a score of 1."""

    kind: str
    start: int
    end: int
    score: float
    is_certain: bool


class Detector(NamedTuple):
    """Boosted trees, a linear calibration from margins to log-odds, and a probability threshold per PII type."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def find(self, text: str) -> list[Finding]:
        """Return all strict matches, plus accepted candidates that overlap no strict or higher-ranked finding."""
        findings = [
            Finding(span.kind, span.start, span.end, 1.0, True)
            for span in find_strict_spans(text)
        ]
        covered = np.zeros(len(text), bool)
        for finding in findings:
            covered[finding.start : finding.end] = True
        for finding in sorted(
            self._accepted(text), key=lambda f: (-f.score, f.start, -f.end)
        ):
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                findings.append(finding)
        return sorted(findings, key=lambda f: (f.start, PII_TYPES.index(f.kind)))

    def _accepted(self, text: str) -> Iterable[Finding]:
        candidates = generate_candidates(text)
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            margins = self.trees.margins(
                np.array([features(text, *candidate) for candidate in batch], float)
            )
            for (span, _), prob in zip(
                batch, sigmoid(self.slope * margins + self.intercept).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    yield Finding(span.kind, span.start, span.end, prob, False)


def train_detector(
    examples: Iterable[AnnotatedText] | None = None,
    max_examples: int = 4000,
    min_precision: float = 0.97,
) -> Detector:
    """Fit a detector on the first ``max_examples`` annotated texts, using synthetic examples by default.

    A candidate is positive if it exactly matches an annotated span. The trees are trained on 75% of the
    texts. The other 25% are held out to calibrate probabilities and select each PII type's threshold:
    the lowest that meets ``min_precision``, with a floor of 0.5.
    """
    rows, labels, pii_types, is_holdout = [], [], [], []
    annotated = (
        generate_synthetic_examples(max_examples)
        if examples is None
        else islice(examples, max_examples)
    )
    for index, (text, spans) in enumerate(annotated):
        true_spans = {Span(*span) for span in spans}
        for span, generator in generate_candidates(text):
            rows.append(features(text, span, generator))
            labels.append(span in true_spans)
            pii_types.append(span.kind)
            is_holdout.append(index % 4 == 3)
    rows, labels, pii_types, is_holdout = (
        np.array(rows, float),
        np.array(labels, float),
        np.array(pii_types),
        np.array(is_holdout),
    )
    if len(set(zip(labels, is_holdout))) < 4:
        raise ValueError(
            "the examples hold too few right and wrong proposals to train and calibrate on"
        )

    trees = fit_trees(rows[~is_holdout], labels[~is_holdout])
    margins, labels, pii_types = (
        trees.margins(rows[is_holdout]),
        labels[is_holdout],
        pii_types[is_holdout],
    )
    (slope,), intercept = fit_logistic(
        margins[:, None], labels, np.ones(len(labels)), np.ones(1)
    )
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        pii_type: _select_threshold(
            probs[pii_types == pii_type], labels[pii_types == pii_type], min_precision
        )
        for pii_type in PII_TYPES
    }
    return Detector(trees, float(slope), intercept, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``(doc_id, spans, redacted)``: the PII findings and the text with each replaced by ``[KIND]``.

    Spans are sorted by start offset, then PII type. Strict matches of different types may overlap, in
    which case they share one placeholder. Overlapping candidates are resolved by highest score, then
    earliest start, then longest span. Null text is treated as empty, and runtime is linear in text length.
    Duplicate rows and null ids are preserved; other columns are ignored. Empty input returns no rows.
    """
    field_types = pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.bool_()
    findings_type = pa.list_(pa.struct(list(zip(Finding._fields, field_types))))

    def detect_batch(texts: pa.Array) -> dict[str, pa.Array]:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            if findings := detector.find(text):
                spans[row], redacted[row] = findings, redact(text, findings)
        return {
            "spans": pa.array(spans, findings_type),
            "redacted": pa.array(redacted, pa.string()),
        }

    findings_col = map_text_batches(
        F.col("text"), lambda: detect_batch, f"spans {_FINDINGS_TYPE}, redacted string"
    )
    findings_df = docs.select(
        document_id(), normalized_text().alias("text")
    ).withColumn("found", findings_col)
    return findings_df.select(
        "doc_id", "found.spans", F.coalesce("found.redacted", "text").alias("redacted")
    )


def redact(text: str, findings: Sequence[Finding]) -> str:
    """Replace each finding in the text with a placeholder. Findings must be sorted by start offset."""
    pieces, position = [], 0
    for finding in findings:
        if finding.start >= position:
            pieces += text[position : finding.start], f"[{finding.kind.upper()}]"
        position = max(position, finding.end)
    return "".join([*pieces, text[position:]])


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        accepted = labels[probs >= threshold]
        if accepted.sum() >= min_precision * len(accepted):
            return threshold
    return 1.0
