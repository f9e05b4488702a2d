"""Offline text encoder using signed feature hashing (Weinberger et al., 2009), run inside Spark tasks.

Features are words, symbols, and character unigrams and bigrams for scripts written without
spaces. They are weighted by sublinear (logarithmic) term frequency so that no single feature
dominates the vector.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Code points of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_RANGES = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
]
_SPACE, _LETTER, _UNSPACED, _SIGN = range(4)
_TEXT_BATCH_SIZE = 128


def hash_words(texts: list[str], dimension: int) -> np.ndarray:
    """Encode each non-blank text as an L2-normalized feature vector."""
    batches = (
        texts[start : start + _TEXT_BATCH_SIZE]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
    return np.concatenate(
        [_unit_vectors(batch, dimension) for batch in batches], dtype=np.float32
    )


def _unit_vectors(texts: list[str], dimension: int) -> np.ndarray:
    rows, hashes = _hash_features(texts)
    unique_keys, counts = np.unique(rows << 32 | hashes, return_counts=True)
    rows, hashes = np.divmod(unique_keys, 1 << 32)
    flat_indices = rows * dimension + hashes % dimension
    weights = 1 + np.log(counts)

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(flat_indices, values, len(texts) * dimension).reshape(
            -1, dimension
        )

    # Signed weights can cancel out in a very short text; fall back to unsigned weights in that case.
    signed = sum_by_bucket(np.where(hashes >> 31, -weights, weights))
    vectors = np.where(
        signed.any(axis=1, keepdims=True), signed, sum_by_bucket(weights)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of every feature occurrence, vectorized across all texts."""
    padded = [text.lower() + " " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    categories = _classify_code_points(code_points)
    starts = np.flatnonzero(
        (categories != _LETTER) | (np.roll(categories, 1) != _LETTER)
    )
    offset_in_word = np.arange(len(code_points)) - np.repeat(
        starts, np.diff(starts, append=len(code_points))
    )
    word_hashes = np.add.reduceat(
        _mix_hashes(offset_in_word << 21 | code_points), starts
    )
    is_feature = categories[starts] != _SPACE

    bigram_starts = np.flatnonzero(
        (categories[:-1] == _UNSPACED) & (categories[1:] == _UNSPACED)
    )
    bigram_hashes = _mix_hashes(
        code_points[bigram_starts] << 21 | code_points[bigram_starts + 1]
    )

    positions = np.concatenate([starts[is_feature], bigram_starts])
    rows = np.searchsorted(
        np.cumsum([len(text) for text in padded]), positions, side="right"
    )
    return rows, (
        np.concatenate([word_hashes[is_feature], bigram_hashes]) >> 32
    ).astype(np.int64)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.full(code_points.max() + 1, _SIGN, dtype=np.int8)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        lookup[code_point] = (
            _SPACE
            if chr(code_point) in " \t\r\n"
            else _LETTER if chr(code_point).isalnum() else _SIGN
        )
    for first, last in _UNSPACED_RANGES:
        lookup[first : last + 1] = _UNSPACED
    return lookup[code_points]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Compute well-mixed 64-bit hashes using the SplitMix64 multipliers."""
    mixed = values.astype(np.uint64) * 0x9E3779B97F4A7C15
    return (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
