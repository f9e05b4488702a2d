"""Count terms in batches of texts. A term is a lowercase word or a word prefix such as ``idiot*``."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.batches import flatten_text_bytes, iter_text_slices

STEM_LENGTHS = range(2, 13)
# A term's strength saturates at 1 when it occurs once per this many words.
SATURATING_WORDS = 50

_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—、。！，：；？"


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format.

    Term ``terms[i]`` occurs ``counts[i]`` times in text ``rows[i]``. ``words`` holds each text's word count.
    """

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    def strengths(self) -> np.ndarray:
        """Return each entry's relative term frequency, scaled by ``SATURATING_WORDS`` and capped at 1."""
        return np.minimum(
            1, SATURATING_WORDS * self.counts / self.words[self.rows]
        ).astype(np.float32)

    def weighted_sums(self, values: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, multiplying each entry by its term's weight."""
        return np.bincount(
            self.rows, values * term_weights[self.terms], len(self.words)
        )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> TermCounts:
    """Count the occurrences of each vocabulary term in each text. Term ids are indices into ``vocabulary``."""
    empty = np.empty(0, np.int32)
    chunks = [TermCounts(empty, empty, empty, empty)]
    num_terms = max(1, len(vocabulary))
    for text_slice in iter_text_slices(texts, 2**21):
        dictionary, codes, text_indices = _words(texts[text_slice])
        flat_indices = []
        for terms in _extract_terms(dictionary):
            term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[codes]
            matches = np.flatnonzero(term_ids >= 0)
            flat_indices.append(text_indices[matches] * num_terms + term_ids[matches])
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        columns = (
            flat_indices // num_terms + text_slice.start,
            flat_indices % num_terms,
            counts,
            np.bincount(text_indices, minlength=text_slice.stop - text_slice.start),
        )
        chunks.append(TermCounts(*(column.astype(np.int32) for column in columns)))
    return TermCounts(*map(np.concatenate, zip(*chunks)))


def find_frequent_terms(texts: pa.Array, min_texts: int) -> pa.Array:
    """Return the terms with a document frequency of at least ``min_texts``."""
    if not len(texts):
        return pa.array([], pa.large_string())
    terms = pc.unique(
        pa.concat_arrays(
            [terms.drop_null() for terms in _extract_terms(_words(texts)[0])]
        )
    )
    return terms.filter(
        np.bincount(count_terms(texts, terms).terms, minlength=len(terms)) >= min_texts
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the word dictionary, plus each token's dictionary code and text index."""
    data, offsets = flatten_text_bytes(texts)
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(_PUNCTUATION_TO_SPACE[data])
    )
    token_lists = pc.utf8_split_whitespace(cleaned_texts)
    encoded = token_lists.flatten().dictionary_encode()
    dictionary = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION))
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(dictionary).to_numpy() > 0)[codes]
    return (
        dictionary,
        codes[is_word],
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
    )


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes for each stem length, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        eligible_words = pc.if_else(pc.greater_equal(lengths, length), words, None)
        yield pc.utf8_replace_slice(eligible_words, length, 2**31, "*")
