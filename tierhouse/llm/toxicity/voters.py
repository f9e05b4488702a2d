"""Labelling functions (LFs): cheap heuristics that either vote toxic or abstain. Individual LFs may be noisy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.sampling import Sample
from tierhouse.llm.toxicity.terms import (
    SATURATING_WORDS,
    TermCounts,
    count_terms,
    find_frequent_terms,
)

# Minimum coverage of toxic texts that a learned term must add, excluding its highest-gain text.
MIN_COVERAGE_GAIN = 0.3


class Lexicon(NamedTuple):
    """An LF that votes toxic if the density of its terms in a text exceeds ``min_share``.

    ``trust`` is the prior precision, which the label model re-estimates.
    """

    name: str
    terms: Sequence[str]
    trust: float = 0.7
    min_share: float = 0.0


class Pattern(NamedTuple):
    """An LF that votes toxic if an RE2 expression matches anywhere in a text."""

    name: str
    expression: str
    trust: float = 0.7


LabellingFunction = Lexicon | Pattern

# Lexicons of common abusive terms by category and language, and regexes for typical personal attacks.
DEFAULT_LABELLING_FUNCTIONS: tuple[LabellingFunction, ...] = (
    Lexicon(
        "stupidity",
        "cretin* dimwit* dumb dumbass* halfwit* idiot* imbecil* moron* nitwit* stupid*".split(),
    ),
    Lexicon(
        "contempt",
        "clown clowns coward* freak freaks loser* pathetic useless worthless".split(),
    ),
    Lexicon(
        "disgust",
        "disgusting filth* garbage repulsive scum* subhuman* trash vermin vile".split(),
    ),
    Lexicon(
        "profanity",
        "arsehole* asshole* bastard* bitch* bullshit* dickhead* fuck* motherfuck* shit shitty".split(),
    ),
    Lexicon("hostility", "despise hate hateful loathe".split(), trust=0.3),
    Lexicon(
        "german_abuse",
        "abschaum arschloch* drecksau dummkopf* miststück scheiße trottel* vollidiot*".split(),
    ),
    Lexicon(
        "french_abuse",
        "abruti* connard* connasse* crétin* enfoiré* merde ordure salaud* salope*".split(),
    ),
    Lexicon(
        "spanish_abuse",
        "cabrón escoria estúpid* gilipollas imbécil* mierda pendej*".split(),
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are)(?: such| just| so)?(?: an?)? (?:disgrace|failure|fool|joke|liar|ugly)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:beat|destroy|hurt|kill|shoot|stab) you\b",
        0.9,
    ),
    Pattern(
        "death_wish",
        r"(?i)\b(?:drop dead|go to hell|hope you die|kill yourself)\b",
        0.9,
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:get lost|nobody (?:likes|wants) you|screw you|shut up)\b",
        0.5,
    ),
    Pattern(
        "masked_word",
        r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|id[1!]ot|st[*]pid)",
    ),
    Pattern("shouting", r"(?:\b[A-Z]{3,}[ ,.!]+){6}", 0.2),
    Pattern("exclaiming", r"[!?]{3}", 0.2),
)


def get_lexicon_terms(lfs: Sequence[LabellingFunction]) -> list[str]:
    """Return the sorted, distinct terms of all lexicons in ``lfs``."""
    return sorted({term for lf in lfs if isinstance(lf, Lexicon) for term in lf.terms})


def apply_labelling_functions(
    lfs: Sequence[LabellingFunction],
    texts: pa.Array,
    counts: TermCounts,
    vocabulary: Sequence[str],
) -> np.ndarray:
    """Return a boolean ``[text, lf]`` vote matrix.

    ``counts`` must be computed over ``vocabulary``, which must include every lexicon's terms.
    """
    votes = np.zeros((len(texts), len(lfs)), bool)
    for column, lf in enumerate(lfs):
        if isinstance(lf, Pattern):
            votes[:, column] = pc.match_substring_regex(texts, lf.expression).to_numpy(
                zero_copy_only=False
            )
        else:
            votes[:, column] = (
                _term_densities(counts, np.isin(vocabulary, lf.terms)) > lf.min_share
            )
    return votes


def induce_lexicons(
    sample: Sample, max_lexicons: int, max_terms: int = 64
) -> list[Lexicon]:
    """Learn lexicons to supplement the predefined ones, each from a random two thirds of the labelled texts."""
    is_toxic = sample.labels == 1
    vocabulary = find_frequent_terms(sample.texts.filter(is_toxic), min_texts=2)
    if is_toxic.all() or not len(vocabulary):
        return []
    counts = count_terms(sample.texts, vocabulary)
    # Toxic texts get weight 1; clean texts get a negative weight that corrects for class-balanced sampling.
    signed_weights = np.where(
        is_toxic, 1, -sample.weights / sample.weights[is_toxic][0]
    )
    is_candidate = (
        np.bincount(
            counts.terms,
            counts.strengths() * signed_weights[counts.rows],
            len(vocabulary),
        )
        > 0
    )
    counts = TermCounts(
        *(column[is_candidate[counts.terms]] for column in counts[:3]), counts.words
    )

    rng, lexicons = np.random.default_rng(0), []
    for index in range(max_lexicons):
        is_selected = _greedy_set_cover(
            counts,
            signed_weights * (rng.random(len(signed_weights)) < 2 / 3),
            vocabulary,
            max_terms,
        )
        if is_selected.any():
            densities = _term_densities(counts, is_selected)
            terms = vocabulary.filter(is_selected).to_pylist()
            lexicons.append(
                Lexicon(
                    f"induced_{index}",
                    terms,
                    min_share=_select_density_threshold(densities, signed_weights),
                )
            )
    return lexicons


def _term_densities(counts: TermCounts, in_lexicon: np.ndarray) -> np.ndarray:
    """Return each text's lexicon term density, smoothed so that one match in a short text isn't overweighted."""
    return counts.weighted_sums(counts.counts, in_lexicon) / (
        counts.words + SATURATING_WORDS
    )


def _greedy_set_cover(
    counts: TermCounts, signed_weights: np.ndarray, vocabulary: pa.Array, max_terms: int
) -> np.ndarray:
    """Greedily select terms by marginal coverage of toxic texts, penalising matches in clean texts."""
    strengths = counts.strengths()
    entry_weights = signed_weights[counts.rows]
    stems = pc.utf8_rtrim(vocabulary, "*")
    uncovered = np.ones(len(signed_weights))
    is_selected = np.zeros(len(vocabulary), bool)
    # Break ties in favour of the longest term, which is the least likely to match harmless words.
    tie_breaker = 1e-6 * pc.utf8_length(stems).to_numpy()
    for _ in range(max_terms):
        gains = entry_weights * np.minimum(strengths, uncovered[counts.rows])
        # Exclude each term's highest-gain text so that a single short text can't get it selected.
        max_gains = np.zeros(len(vocabulary))
        np.maximum.at(max_gains, counts.terms, gains)
        term_scores = (
            np.bincount(counts.terms, gains, len(vocabulary)) - max_gains + tie_breaker
        )
        best_term = term_scores.argmax()
        if term_scores[best_term] < MIN_COVERAGE_GAIN:
            break
        is_selected[best_term], stem = True, stems[best_term].as_py()
        # Exclude prefixes and extensions of this stem to avoid double-counting the same words.
        is_prefix = pc.is_in(
            stems, pa.array([stem[:end] for end in range(len(stem))], stems.type)
        )
        tie_breaker[
            pc.or_(is_prefix, pc.starts_with(stems, stem)).to_numpy(
                zero_copy_only=False
            )
        ] = -np.inf
        is_covered = (counts.terms == best_term) & (entry_weights > 0)
        rows = counts.rows[is_covered]
        uncovered[rows] = np.maximum(0, uncovered[rows] - strengths[is_covered])
    return is_selected


def _select_density_threshold(
    densities: np.ndarray, signed_weights: np.ndarray
) -> float:
    """Return the threshold that minimises weighted error, midway between the densities on either side of it."""
    order = np.argsort(-densities, kind="stable")[: np.count_nonzero(densities)]
    split_index = np.cumsum(signed_weights[order]).argmax()
    return float(np.append(densities[order], 0)[split_index : split_index + 2].mean())
