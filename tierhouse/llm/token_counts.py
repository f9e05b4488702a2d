"""Count tokens with a unigram vocabulary, memoizing the segmentation of each word prefix.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore inserts its
distinct pre-tokens into a trie whose nodes store the forward score and token count of their prefix,
and reads a pre-token's count from its terminal node. No text is shuffled.
"""

import math
from array import array
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tierhouse.llm.batches import map_text_batches
from tierhouse.llm.corpus import document_id, normalized_text

WORD_START = "\u2581"
# An unknown character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
# Maximum cached prefix length. Longer prefixes rarely recur, so their trie edges aren't stored.
SHARED_DEPTH = 256


class UnigramVocabulary(NamedTuple):
    """The log probability of each piece. With ``byte_fallback``, an unknown character counts as one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = True


def read_sentencepiece(path: str) -> UnigramVocabulary:
    """Load the vocabulary of a SentencePiece model.

    Unigram models provide log probabilities. BPE models store only ranks, which are converted to
    probabilities using Zipf's law, so token counts only approximate those of the BPE model.
    """
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = range(model.get_piece_size())
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(scores, 1)
        }
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, max_nodes: int = 600_000
) -> DataFrame:
    """Return ``(doc_id, n_pre_tokens, n_tokens, log_prob)`` for the most likely segmentation of each text.

    Text is split on every space, and each pre-token is prefixed with the word-start marker. Null and
    empty texts have no tokens and a log probability of 0. Ties go to the segmentation with the fewest
    tokens. A task resets its trie once it exceeds ``max_nodes`` nodes, which bounds memory without
    affecting results. Duplicate rows and null ids are preserved; other columns are ignored. Texts are
    never truncated. Empty input returns no rows.
    """
    schema = "n_pre_tokens bigint, n_tokens bigint, log_prob double"
    counts = map_text_batches(
        normalized_text(), lambda: PrefixTrie(vocabulary, max_nodes).count, schema
    )
    return docs.select(document_id(), counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


class PrefixTrie:
    """A trie that caches the best score and token count of each pre-token prefix. Node 0 is the empty prefix."""

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int):
        # Include the proper suffixes of each piece so that the backward search can stop early.
        self._endings = {
            piece[start:]: -math.inf
            for piece in vocabulary.scores
            for start in range(1, len(piece))
        }
        self._endings.update(vocabulary.scores)
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._max_nodes = max_nodes
        self._clear()

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the pre-token count, token count and total log probability of each text."""
        if len(self.scores) > self._max_nodes:
            self._clear()
        nonempty_indices = np.flatnonzero(pc.binary_length(texts))
        words = pc.split_pattern(texts.take(nonempty_indices), " ")
        dict_encoded = words.flatten().dictionary_encode()
        text_indices = nonempty_indices[pc.list_parent_indices(words).to_numpy()]
        terminals = np.array(
            [
                self.insert(WORD_START + word)
                for word in dict_encoded.dictionary.to_pylist()
            ],
            np.int64,
        )
        nodes = terminals[dict_encoded.indices.to_numpy()]
        return {
            "n_pre_tokens": np.bincount(text_indices, minlength=len(texts)),
            "n_tokens": np.bincount(
                text_indices, np.array(self.counts)[nodes], len(texts)
            ).astype(np.int64),
            "log_prob": np.bincount(
                text_indices, np.array(self.scores)[nodes], len(texts)
            ).astype(np.float64),
        }

    def insert(self, word: str) -> int:
        """Insert a pre-token and return its terminal node. Only uncached prefixes are scored."""
        children, node, path = self._children, 0, [0]
        for character in word:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = self._add_node(word, path)
                if len(path) <= SHARED_DEPTH:
                    children[edge] = node
            path.append(node)
        return node

    def _add_node(self, word: str, path: list[int]) -> int:
        """Add a node extending ``path`` by one character, scoring every possible final piece (one Viterbi step)."""
        scores = self.scores
        counts = self.counts
        suffix_scores = self._endings
        end = len(path)
        best_score, best_count = -math.inf, 0
        if suffix_scores.get(word[end - 1], best_score) == best_score:
            best_score = scores[path[-1]] + self._unknown_score
            best_count = counts[path[-1]] + (
                len(word[end - 1].encode()) if self._byte_fallback else 1
            )
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(word[start:end])
            if score is None:
                break
            prev_node = path[start]
            score += scores[prev_node]
            if score > best_score or (
                score == best_score and counts[prev_node] < best_count
            ):
                best_score = score
                best_count = counts[prev_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self.scores, self.counts = array("d", [0.0]), array("i", [0])
