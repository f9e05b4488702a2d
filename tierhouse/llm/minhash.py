"""Shingling, b-bit MinHash signatures, and similarity matching within a block of shingle sets.

A signature stores the low bits of many minimum hash values, packed into 64-bit words. Each word is also
an LSH band: sets that match on a whole word are candidates. Similarity is estimated by counting the
fields in which two signatures differ, and candidates with a high enough estimate are compared exactly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd constant close to 2^64 divided by the golden ratio, used to combine word hashes into shingle hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 128


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash scheme defined by a similarity threshold and a maximum false negative rate.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    The number of bands and the cutoff for estimated similarity both derive from ``max_miss_rate``: each
    misses at most that fraction of the pairs exactly at the threshold, and far fewer of those above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bits: int = 8
    max_miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "a shingle needs a word, the percentage must be 1 to 100, and the bits 1 to 16"
            )

    @property
    def minima_per_band(self) -> int:
        """The number of MinHash values that fit in one 64-bit word."""
        return 64 // self.bits

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands (64-bit words) in a signature."""
        band_miss_rate = 1 - (self.min_percent / 100) ** self.minima_per_band
        return (
            math.ceil(math.log(self.max_miss_rate, band_miss_rate))
            if band_miss_rate
            else 1
        )

    @cached_property
    def min_estimate(self) -> float:
        """The estimated similarity below which candidates are pruned, derived from Hoeffding's inequality."""
        margin = math.sqrt(
            -math.log(self.max_miss_rate) / (2 * self.bands * self.minima_per_band)
        )
        return self.min_percent / 100 - margin / (1 - 2.0**-self.bits)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
        ``shingle_words`` words is a single shingle, and a text with no words has no shingles.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes[: max(1, len(word_hashes) - self.shingle_words + 1)]
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[shift : shift + len(hashes)]
            )
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low bits of the set's minimum under each multiply-shift hash, packed into one word per band."""
        keys = shingles.view(np.uint64)[:, None]
        minima = np.full_like(self._multipliers, 2**64 - 1)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            np.minimum(
                minima,
                (keys[start : start + _SHINGLES_PER_BATCH] * self._multipliers).min(
                    axis=0
                ),
                out=minima,
            )
        low_bits = (minima >> 32) & (2**self.bits - 1)
        return (low_bits.reshape(self.bands, -1) @ self._field_units).view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each of the other signatures, correcting for b-bit collisions."""
        diff = (others ^ signature).view(np.uint64)
        lsb_mask = self._field_units.sum()
        msb_mask = lsb_mask << (self.bits - 1)
        # Adding all ones to a field's lower bits carries into its top bit if any of those bits was set.
        mismatches = np.bitwise_count(
            (((diff & (msb_mask - lsb_mask)) + (msb_mask - lsb_mask)) | diff) & msb_mask
        ).sum(axis=-1)
        collision_rate = 2.0**-self.bits
        return (1 - mismatches / len(self._multipliers) - collision_rate) / (
            1 - collision_rate
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [
                xxh3_64_intdigest(b"", seed) | 1
                for seed in range(self.bands * self.minima_per_band)
            ],
            np.uint64,
        )

    @cached_property
    def _field_units(self) -> np.ndarray:
        return np.array(
            [1 << (self.bits * field) for field in range(self.minima_per_band)],
            np.uint64,
        )


class ComparisonBlock:
    """A bounded block of shingle sets that are compared with each other and then probed with one set at a time.

    Sets are indexed from 0. ``groups`` holds each set's connected component, given the matches found so far.
    """

    def __init__(
        self,
        minhash: MinHash,
        signatures: Sequence[np.ndarray],
        sets: Sequence[np.ndarray],
    ):
        self._minhash = minhash
        self._signatures = np.stack(signatures)
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._vocabulary, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self.groups = np.arange(len(sets))
        for index in range(1, len(sets)):
            self.link(signatures[index], sets[index], among=index + 1)

    def link(
        self, signature: np.ndarray, shingles: np.ndarray, among: int | None = None
    ) -> int | None:
        """Merge the components of all sets that match the given set, and return the index of one match or None.

        If ``among`` is given, only the first ``among`` sets are compared.
        """
        signatures = self._signatures[:among]
        candidates = np.flatnonzero((signatures == signature).any(axis=1))
        likely_matches = candidates[
            self._minhash.estimate(signature, signatures[candidates])
            >= self._minhash.min_estimate
        ]
        if not len(likely_matches) or not len(
            matches := likely_matches[self._is_similar(shingles, likely_matches)]
        ):
            return None
        should_merge = np.bincount(self.groups[matches], minlength=len(self.groups)) > 0
        self.groups[should_merge[self.groups]] = self.groups[matches[0]]
        return matches[0]

    def _is_similar(self, shingles: np.ndarray, members: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._vocabulary, shingles).clip(
            max=len(self._vocabulary) - 1
        )
        in_probe = np.zeros(len(self._vocabulary), bool)
        in_probe[positions[self._vocabulary[positions] == shingles]] = True
        sizes = self._sizes[members]
        shingle_ids = np.concatenate([self._sets[member] for member in members])
        overlap = np.add.reduceat(
            in_probe[shingle_ids], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * overlap >= self._minhash.min_percent * (
            sizes + len(shingles) - overlap
        )
