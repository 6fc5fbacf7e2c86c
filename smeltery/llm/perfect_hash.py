"""A minimal perfect hash function using about three bits per key.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Keys
are hashed into a bit array; those without a collision set their bit, and the rest move on to the
next, smaller array. A key's slot is its rank: the number of set bits before its own.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from smeltery.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 128-bit keys, each a row of two ``uint64``, onto the slots 0 to n - 1."""

    level_sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = 64 * (1 + _BITS_PER_KEY * len(keys) // 64)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), bits.view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original set get -1 or an arbitrary slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (size, offset) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            word_idx, bit_idx = np.divmod(
                offset + _hash_to_positions(keys[unresolved], level, size), 64
            )
            shifted_words = self.words[word_idx] >> bit_idx.astype(np.uint64)
            is_set = (shifted_words & np.uint64(1)).astype(bool)
            rank = self._set_through[word_idx] - np.bitwise_count(shifted_words)
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
        return slots

    @cached_property
    def _set_through(self) -> np.ndarray:
        return np.cumsum(np.bitwise_count(self.words), dtype=np.int64)


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(size)).astype(np.int64)
