"""Cache token ids so that a worker tokenises each distinct word only once."""

from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import binary_array, to_bytes_list, flat_bytes

TOKEN_DTYPE = np.dtype("<u4")

# Python's memory overhead per cache entry, excluding the bytes of the word and its ids.
_ENTRY_BYTES = 120
_WORDS_PER_CALL = 2**13

# Maps words to their token ids, packed as ``TOKEN_DTYPE`` bytes.
EncodeWords = Callable[[Sequence[bytes]], list[bytes]]


class WordCache:
    """Encodes texts word by word, for tokenizers whose tokens never span a word and the next space.

    A word includes its leading whitespace. ``marks`` lists the punctuation marks that never share
    a token with a preceding ASCII letter; splitting on them reduces the number of distinct words.
    When the cache is full, it evicts the newest entries and retains the oldest three quarters,
    which contain the frequent words.
    """

    def __init__(self, marks: bytes = b"", max_bytes: int = 2**27):
        self._marks = marks
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0
        self._lasting = (
            0,
            0,
        )  # Count and size in bytes of the entries that are never evicted.

    def encode(
        self, texts: pa.Array, encode_words: EncodeWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all texts, and per-text offsets into it."""
        data, offsets = flat_bytes(texts)
        is_boundary = self.cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(to_bytes_list(words.dictionary), encode_words)
        ids, word_offsets = flat_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word. A missed boundary never changes the ids.

        A space starts a word only if the preceding character is definitely not whitespace. All
        non-ASCII whitespace, and SentencePiece's space marker, start with byte C2, E1, E2 or E3.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data == ord(" "))
        prev1, prev2, prev3 = (
            data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3)
        )
        ends_character = (prev1 > ord(" ")) & (prev1 < 0xC0)
        is_boundary[space_idx] = (
            ends_character & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
        )
        for mark in self._marks:
            mark_idx = np.flatnonzero(data == mark)
            is_boundary[mark_idx] = (
                data.take(mark_idx - 1, mode="clip") | 0x20
            ) - np.uint8(ord("a")) < 26
        return is_boundary

    def _look_up(self, words: list[bytes], encode_words: EncodeWords) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_ids = list(
            chain.from_iterable(map(encode_words, batched(misses, _WORDS_PER_CALL)))
        )
        self._remember(misses, new_ids)
        new_ids_iter = iter(new_ids)
        return [next(new_ids_iter) if ids is None else ids for ids in cached_ids]

    def _remember(self, words: list[bytes], encoded: list[bytes]) -> None:
        self._known.update(zip(words, encoded))
        self._bytes += _ENTRY_BYTES * len(words) + sum(map(len, words + encoded))
        if self._bytes <= 0.75 * self._max_bytes:
            self._lasting = len(self._known), self._bytes
        elif self._bytes > self._max_bytes:
            num_retained, self._bytes = self._lasting
            for _ in range(len(self._known) - num_retained):
                self._known.popitem()
