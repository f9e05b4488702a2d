"""Test toxicity voters (labeling functions), the label model and held-out accuracy. All insults are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_column
from tests.support import rows
from tierhouse.llm import jobs
from tierhouse.llm.toxicity.classifier import (
    ToxicityModel,
    fit_from_vote_patterns,
    score_toxicity,
    train_toxicity_model,
)
from tierhouse.llm.toxicity.label_model import UNLABELLED
from tierhouse.llm.toxicity.terms import count_terms
from tierhouse.llm.toxicity.voters import Lexicon, Pattern
from tierhouse.runtime import create_local_df


def test_terms_match_whole_words_or_prefixes_case_insensitively():
    texts = pa.array(["", "IDIOT, «idiots»!idiotic", "no antiidiot here", "Élan élan"])
    counts = count_terms(texts, pa.array(["idiot", "idiot*", "él*"], pa.large_string()))
    assert list(zip(*counts[:3])) == [(1, 0, 1), (1, 1, 3), (3, 2, 2)]
    assert counts.words.tolist() == [0, 3, 3, 2]


@pytest.mark.parametrize("max_local", [1000, 0], ids=["collected", "distributed"])
def test_label_model_recovers_voter_accuracies_and_correlation_without_labels(
    spark, max_local
):
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.3], [0.01, 0.02, 0.05, 0.01, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(votes)) < 0.95)])
    pattern_counts = Counter((votes @ (1 << np.arange(6))).tolist())
    patterns_df = create_local_df(
        spark,
        [(v, UNLABELLED, n) for v, n in pattern_counts.items()],
        "votes bigint, label int, count bigint",
    )
    model = fit_from_vote_patterns(
        patterns_df.coalesce(2), np.array([0.7] * 4 + [0.4] * 2), max_local
    )
    assert model.accuracies == pytest.approx(
        [is_toxic[column].mean() for column in votes.T], abs=0.08
    )
    assert model.parents[5] == 4 and model.correlations[4, 5] > 0.9 > 0.2 > abs(
        model.correlations[0, 1]
    )
    assert np.mean((model.posterior(votes) > 0.5) == is_toxic) > 0.96
    assert model.posterior(np.array([[False] * 4 + [True] * 2])) < 0.2


def test_scores_match_reference_logistic_model_over_votes_and_terms(spark):
    def compute_expected_score(text: str) -> float:
        words = text.split()
        counts = [sum(word.startswith("ko") for word in words), words.count("the")]
        votes = [counts[0] / (len(words) + 50) > 0.1, "mal ba" in text]
        features = [*votes, *(min(1, 50 * count / len(words)) for count in counts)]
        return 1 / (1 + np.exp(1 - np.dot(features, [0.5, 2, -1, 0.25])))

    voters = [Lexicon("stem", ["ko*"], min_share=0.1), Pattern("phrase", "mal ba")]
    model = ToxicityModel(
        voters, None, ["ko*", "the"], np.array([0.5, 2]), np.array([-1, 0.25]), -1.0
    )
    texts = [(n, generate_text(n, 1 + 3 * n)) for n in range(100)]
    assert rows(score_toxicity(documents(spark, texts), model)) == [
        (n, pytest.approx(compute_expected_score(t))) for n, t in texts
    ]


def test_job_achieves_high_f1_on_held_out_documents(spark, medium_dir):
    labels = read_column(medium_dir, "labels", "toxic")
    scores = jobs.toxicity_scores(spark, medium_dir).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert len(scores) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_training_learns_out_of_lexicon_stem_and_tolerates_invalid_labels(spark):
    texts = [
        (
            n,
            generate_text(n, 60)
            + f" zorg{generate_text(n, 1)} zorg{generate_text(-n, 1)}" * (n % 5 == 0),
        )
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(100)),
        (None, 1),
        (0, 0),
        (0, 1),
        (200, None),
        (201, 7),
        (999, 1),
    ]
    model = train_toxicity_model(
        documents(spark, texts), documents(spark, labels, "doc_id bigint, toxic int")
    )
    flagged_df = score_toxicity(documents(spark, texts), model).filter("score > 0.5")
    assert rows(flagged_df.select("doc_id")) == [(n,) for n in range(0, 300, 5)]


def test_model_trained_without_labels_scores_edge_case_rows(spark):
    insults = [
        "shut up, you stupid pathetic loser",
        "what a worthless idiot, pure trash",
        "you are a joke, moron scum",
    ]
    corpus = [
        (100 + n, f"{generate_text(n, 30)} {insults[n % 3] * (n < 30)}")
        for n in range(200)
    ]
    docs = documents(spark, corpus + EDGE_CASE_ROWS)
    scores = score_toxicity(docs, train_toxicity_model(docs)).collect()
    assert len(scores) == len(corpus) + len(EDGE_CASE_ROWS)
    assert sorted(row.doc_id for row in scores if row.score >= 0.3) == list(
        range(100, 130)
    )


def test_model_trained_on_empty_input_returns_low_scores(odd_docs, no_docs):
    model = train_toxicity_model(no_docs)
    assert rows(score_toxicity(no_docs, model)) == []
    assert all(0 < row.score < 0.1 for row in score_toxicity(odd_docs, model).collect())
