"""A minimal perfect hash of 128-bit keys, after Limasset et al., "Fast and Scalable Minimal Perfect Hashing" (2017).

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed into a smaller
array at the next level. A key's slot is its bit's rank (the number of set bits before it), so n keys map to slots
0 to n - 1 using 3.3 bits per key.
"""

from itertools import count

import numpy as np

# Bits allocated at each level per remaining key.
SLOTS_PER_KEY = 2


class PerfectHash:
    """Minimal perfect hash stored as concatenated bit arrays of 64-bit ``words``, plus the word count per level."""

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words, self.level_words = words, level_words
        popcounts = np.bitwise_count(words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash from one or more distinct keys, each given as two unsigned 64-bit halves."""
        levels = []
        for level in count():
            size = -(-SLOTS_PER_KEY * len(high) // 64) * 64
            positions = _slot_indices(high, low, level, size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
            if not len(high):
                return cls(
                    np.concatenate(levels),
                    np.array([len(words) for words in levels], "<i8"),
                )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Keys outside the build set return -1 or another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        word_offset = 0
        for level, word_count in enumerate(self.level_words.tolist()):
            positions = _slot_indices(
                high[pending], low[pending], level, 64 * word_count
            )
            word_index = word_offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            word = self.words[word_index]
            is_set = (word & bit_mask) != 0
            slots[pending[is_set]] = (
                self._ones_before[word_index] + np.bitwise_count(word & bit_mask - 1)
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + word_count
        return slots


def _slot_indices(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (_splitmix64(_splitmix64(high + level) ^ low) % size).astype(np.int64)


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the output mixing function of the SplitMix64 generator."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
