"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020). If no shingle repeats, the measure equals the Jaccard similarity of the sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from smeltery.llm.arrays import (
    GOLDEN_RATIO,
    to_bytes_list,
    mix64,
    lengths_to_offsets,
    expand_segments,
)

SLOT_DTYPE = np.dtype("<u2")

_SHINGLE_BITS = np.uint64(48)
_SLOT_MASK = np.uint64(np.iinfo(SLOT_DTYPE).max)
_ARRIVALS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Bags:
    """One bag (multiset) of shingles per text, stored as sorted distinct hashes and their counts."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words_per_shingle: int) -> "Bags":
        """Build shingle bags for up to 65,536 texts, lowercased and split on whitespace.

        A text shorter than one shingle, including an empty text, is treated as a single shingle.
        """
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
        encoded_words = words.flatten().cast(pa.binary()).dictionary_encode()
        dictionary_hashes = map(
            xxhash.xxh3_64_intdigest, to_bytes_list(encoded_words.dictionary)
        )
        word_hashes = np.fromiter(dictionary_hashes, np.uint64)[
            encoded_words.indices.to_numpy()
        ]

        word_counts = words.value_lengths().to_numpy()
        padding = words_per_shingle - 1
        padded_hashes = np.insert(
            word_hashes, np.repeat(np.cumsum(word_counts), padding), 0
        )
        rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for shift in range(words_per_shingle):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO
                + padded_hashes[shift : shift + len(rolling_hashes)]
            )
        text_idx, shingle_idx = expand_segments(np.maximum(word_counts - padding, 1))
        shingles = rolling_hashes[
            lengths_to_offsets(word_counts + padding)[text_idx] + shingle_idx
        ] >> (64 - _SHINGLE_BITS)

        packed_keys = text_idx.astype(np.uint64) << _SHINGLE_BITS | shingles
        packed_keys, weights = np.unique(packed_keys, return_counts=True)
        offsets = np.searchsorted(
            packed_keys >> _SHINGLE_BITS, np.arange(len(texts) + 1, dtype="u8")
        )
        return cls(packed_keys & (1 << _SHINGLE_BITS) - 1, weights, offsets)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the exact probability Jaccard similarity of two bags.

        It sums, over the shared shingles i, 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
        When sorted by x / y, the larger argument changes only once, so prefix sums give each term.
        """
        (left_shingles, x), (right_shingles, y) = self._bag(left_idx), self._bag(
            right_idx
        )
        match_idx = np.searchsorted(right_shingles, left_shingles)
        is_shared = right_shingles.take(match_idx, mode="clip") == left_shingles
        x_total = x.sum()
        y_total = y.sum()
        x = x[is_shared]
        y = y[match_idx[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return np.sum(
            1 / ((x_total - x.cumsum()) / x + (y_total - y.sum() + y.cumsum()) / y)
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return a signature per bag. Two bags match in a slot with probability equal to their similarity.

        Each shingle is a Poisson process whose rate is its weight. Every arrival picks a slot, and
        a slot stores 16 bits of the shingle that arrives first. A shingle is dropped once its arrival
        time exceeds that of every slot in its bag, since later arrivals cannot change the signature.
        """
        min_arrivals = np.full(
            (len(self.offsets) - 1, num_slots), np.iinfo(np.uint64).max
        )
        bag_idx, _ = expand_segments(np.diff(self.offsets))
        shingles = self.shingles
        weights = self.weights
        elapsed = np.zeros(len(bag_idx))
        total_draws = 0
        while len(bag_idx):
            num_draws = max(
                1, min(total_draws // 2, _ARRIVALS_PER_BATCH // len(bag_idx))
            )
            counter = np.arange(
                total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64
            )[:, None]
            random_bits = mix64(shingles + counter * GOLDEN_RATIO).view("<u4")
            wait_times = -np.log((random_bits[:, 0::2] + 0.5) * 2.0**-32)
            arrival_times = elapsed + wait_times.cumsum(axis=0) / weights
            slot_idx = bag_idx * num_slots + (
                random_bits[:, 1::2].astype(np.int64) * num_slots >> 32
            )
            # Positive doubles sort like their bit patterns, so the low bits can store the shingle hash.
            arrivals = (
                arrival_times.view(np.uint64) & ~_SLOT_MASK | shingles & _SLOT_MASK
            )
            np.minimum.at(min_arrivals.ravel(), slot_idx.ravel(), arrivals.ravel())
            active = np.flatnonzero(arrivals[-1] <= min_arrivals.max(axis=1)[bag_idx])
            bag_idx = bag_idx[active]
            shingles = shingles[active]
            weights = weights[active]
            elapsed = arrival_times[-1, active]
            total_draws = total_draws + num_draws
        return min_arrivals.astype(SLOT_DTYPE)

    def _bag(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        bag_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.shingles[bag_slice], self.weights[bag_slice]
