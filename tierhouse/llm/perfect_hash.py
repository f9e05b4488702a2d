"""Minimal perfect hash function for 32-byte digests, stored as a cascade of bit arrays.

Each level hashes the remaining digests into twice as many bits. A digest with no collision sets its
bit, and colliding digests move to the next level. A digest's slot is its rank, the number of set bits
before its own, so *n* digests map to slots 0 to *n* - 1 using a little over three bits each.
"""

from typing import NamedTuple

import numpy as np

DIGEST_BYTES = 32
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class PerfectHash(NamedTuple):
    """A minimal perfect hash, stored as the number of bits per level and the packed bits of all levels."""

    level_sizes: list[int]
    bits: bytes

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up the slot of each digest. A digest outside the key set gets another digest's slot or -1."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(is_set) - 1
        slots = np.full(len(digests), -1)
        pending, offset = np.arange(len(digests)), 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _bit_positions(digests[pending], level, size)
            found = is_set[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots


def as_digests(data: bytes | np.ndarray) -> np.ndarray:
    """View a buffer of concatenated digests as rows of four 64-bit words."""
    return np.frombuffer(data, "<u8").reshape(-1, DIGEST_BYTES // 8)


def build_perfect_hash(digests: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash over the digests, which must be distinct."""
    levels = []
    while len(digests):
        if len(levels) == 256:
            raise ValueError("the digests are not distinct")
        size = max(8, 2 * len(digests))
        positions = _bit_positions(digests, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        digests = digests[~levels[-1][positions]]
    bits = np.concatenate([np.empty(0, bool), *levels])
    return PerfectHash([len(level) for level in levels], np.packbits(bits).tobytes())


def _bit_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = np.full(len(digests), (level + 1) * _GOLDEN % 2**64, np.uint64)
    for word in digests.T:
        mixed ^= word
        mixed = (mixed ^ mixed >> 30) * _MIX_1
        mixed = (mixed ^ mixed >> 27) * _MIX_2
        mixed ^= mixed >> 31
    return (mixed % size).astype(np.int64)
