"""Train a linear toxicity classifier on probabilistic labels and score documents with it."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_text_batches
from tierhouse.llm.corpus import document_id, normalized_text
from tierhouse.llm.logistic import fit_logistic, sigmoid
from tierhouse.llm.sampling import (
    Sample,
    SampleLimits,
    sample_texts,
    select_sampling_keys,
)
from tierhouse.llm.toxicity.label_model import (
    UNLABELLED,
    LabelModel,
    fit_label_model,
    compute_expected_counts,
)
from tierhouse.llm.toxicity.terms import TermCounts, count_terms, find_frequent_terms
from tierhouse.llm.toxicity.voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    LabellingFunction,
    apply_labelling_functions,
    induce_lexicons,
    get_lexicon_terms,
)
from tierhouse.runtime import materialize, release_stages

# Each text's votes are bit-packed into a single long.
MAX_LABELLING_FUNCTIONS = 63
# Collect up to this many distinct vote patterns to the driver; above that, aggregate on the executors.
MAX_LOCAL_PATTERNS = 20_000
CLASSIFIER_TERMS = 256


class ToxicityModel(NamedTuple):
    """A linear classifier over votes and term strengths, with the label model used to train it."""

    voters: Sequence[LabellingFunction]
    label_model: LabelModel
    vocabulary: Sequence[str]
    vote_weights: np.ndarray
    term_weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    max_induced_lexicons: int = 12,
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Apply the labelling functions (LFs) to all documents, fit the label model, and train the classifier.

    ``labels`` is an optional ``(doc_id, toxic)`` DataFrame that may cover only a few documents. It anchors
    the label model and is used to learn up to ``max_induced_lexicons`` extra LFs. Rows with a null id or a
    label other than 0 or 1 are ignored, and conflicting labels resolve to 1. The lexicons and the classifier
    are each fitted on a sample within ``sample_limits``. If ``docs`` is empty, the model scores every text low.
    """
    if len(lfs) + max_induced_lexicons > MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there can be at most {MAX_LABELLING_FUNCTIONS} voters")
    if labels is None:
        labels = docs.sparkSession.sql("SELECT 0L AS doc_id, 0 AS toxic LIMIT 0")
    known_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").select(
        document_id(), "toxic"
    )
    known_labels = materialize(
        known_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int")).alias("label")
        )
    )
    if not known_labels.isEmpty():
        labelled_sample = sample_texts(
            docs, select_sampling_keys(docs).join(known_labels, "doc_id"), sample_limits
        )
        lfs = [*lfs, *induce_lexicons(labelled_sample, max_induced_lexicons)]

    doc_votes = materialize(
        select_sampling_keys(docs, _packed_votes(lfs).alias("votes"))
    )
    patterns = (
        doc_votes.join(known_labels, "doc_id", "left")
        .fillna(UNLABELLED, "label")
        .groupBy("votes", "label")
        .count()
    )
    label_model = fit_from_vote_patterns(
        materialize(patterns), np.array([lf.trust for lf in lfs])
    )

    @F.arrow_udf("boolean")
    def is_likely_toxic(packed: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_unpack_votes(packed, len(lfs))) >= 0.5)

    sample = sample_texts(
        docs, doc_votes.withColumn("label", is_likely_toxic("votes")), sample_limits
    )
    release_stages(known_labels, doc_votes)
    return _fit_classifier(sample, lfs, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)``, where ``score`` is the probability that the text is toxic.

    Scoring uses the full text and ignores other columns. Null and empty texts score the same as a text
    with no toxicity signal. Every input row produces an output row, including duplicates and null ids.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        votes, counts = _extract_features(texts, model.voters, model.vocabulary)
        margins = votes @ model.vote_weights + counts.weighted_sums(
            counts.strengths(), model.term_weights
        )
        return {"score": sigmoid(margins + model.intercept)}

    return docs.select(
        document_id(),
        map_text_batches(normalized_text(), lambda: score_batch, "score double")[
            "score"
        ].alias("score"),
    )


def fit_from_vote_patterns(
    patterns: DataFrame,
    prior_precisions: np.ndarray,
    max_local_patterns: int = MAX_LOCAL_PATTERNS,
) -> LabelModel:
    """Fit the label model on ``(votes, label, count)`` rows, where ``votes`` is a bit-packed long."""

    def compute_batch_counts(
        model: LabelModel | None, batch: pa.Table | pa.RecordBatch
    ) -> np.ndarray:
        votes = _unpack_votes(batch["votes"], len(prior_precisions))
        return compute_expected_counts(
            model,
            prior_precisions,
            votes,
            batch["label"].to_numpy(),
            batch["count"].to_numpy(),
        )

    def compute_distributed_counts(model: LabelModel | None) -> np.ndarray:
        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat_counts = compute_batch_counts(model, batch).ravel()
                yield pa.record_batch(
                    {"cell": np.arange(len(flat_counts)), "texts": flat_counts}
                )

        totals = (
            patterns.mapInArrow(compute_partial_counts, "cell bigint, texts double")
            .groupBy("cell")
            .sum("texts")
        )
        return (
            totals.toArrow()
            .sort_by("cell")[1]
            .to_numpy()
            .reshape(2, len(prior_precisions) + 1, -1)
        )

    if patterns.count() > max_local_patterns:
        return fit_label_model(compute_distributed_counts)
    local_patterns = patterns.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    return fit_label_model(lambda model: compute_batch_counts(model, local_patterns))


def _extract_features(
    texts: pa.Array, lfs: Sequence[LabellingFunction], vocabulary: Sequence[str]
) -> tuple[np.ndarray, TermCounts]:
    counts = count_terms(texts, pa.array(vocabulary, pa.large_string()))
    return apply_labelling_functions(lfs, texts, counts, vocabulary), counts


def _packed_votes(lfs: Sequence[LabellingFunction]) -> Column:
    vocabulary = get_lexicon_terms(lfs)

    def pack_batch_votes(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "votes": _extract_features(texts, lfs, vocabulary)[0]
            @ (1 << np.arange(len(lfs)))
        }

    return map_text_batches(
        normalized_text(), lambda: pack_batch_votes, "votes bigint"
    )["votes"]


def _unpack_votes(packed: pa.Array | pa.ChunkedArray, num_lfs: int) -> np.ndarray:
    return (packed.to_numpy()[:, None] >> np.arange(num_lfs) & 1).astype(bool)


def _fit_classifier(
    sample: Sample, lfs: Sequence[LabellingFunction], label_model: LabelModel
) -> ToxicityModel:
    lexicon_terms = get_lexicon_terms(lfs)
    if not len(sample.texts):
        prior_log_odds = np.log(label_model.toxic_share / (1 - label_model.toxic_share))
        return ToxicityModel(
            lfs,
            label_model,
            lexicon_terms,
            np.zeros(len(lfs)),
            np.zeros(len(lexicon_terms)),
            prior_log_odds,
        )
    targets = label_model.posterior(
        _extract_features(sample.texts, lfs, lexicon_terms)[0]
    )
    weights = sample.weights / sample.weights.min()
    vocabulary = sorted(
        {*lexicon_terms, *_select_discriminative_terms(sample.texts, targets, weights)}
    )

    votes, counts = _extract_features(sample.texts, lfs, vocabulary)
    strengths = np.zeros((len(targets), len(vocabulary)))
    strengths[counts.rows, counts.terms] = counts.strengths()
    # Regularise votes more strongly than terms, or the classifier would just reproduce the label model.
    penalties = np.repeat([1.0, 0.1], [len(lfs), len(vocabulary)])
    coefficients, intercept = fit_logistic(
        np.column_stack([votes, strengths]), targets, weights, penalties
    )
    return ToxicityModel(
        lfs, label_model, vocabulary, *np.split(coefficients, [len(lfs)]), intercept
    )


def _select_discriminative_terms(
    texts: pa.Array, targets: np.ndarray, weights: np.ndarray
) -> list[str]:
    """Select the terms whose weighted strength in toxic texts most exceeds that in clean texts."""
    candidates = find_frequent_terms(texts.filter(targets >= 0.5), min_texts=3)
    counts = count_terms(texts, candidates)
    term_scores = np.bincount(
        counts.terms,
        counts.strengths() * (weights * (2 * targets - 1))[counts.rows],
        len(candidates),
    )
    top_indices = np.argsort(-term_scores, kind="stable")[:CLASSIFIER_TERMS]
    return candidates.take(top_indices[term_scores[top_indices] > 1]).to_pylist()
