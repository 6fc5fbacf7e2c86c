"""The first stage of a SentencePiece normaliser: rules such as NFKC, compiled to a transducer.

A model file stores the rules as a double-array trie over UTF-8 bytes (Aoe, "An Efficient Digital
Search Algorithm by Using a Double-Array Structure", 1989), followed by their replacements.
Leftmost-longest matches are replaced, and all other bytes are copied unchanged.
"""

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    expand_segments,
)


class CharacterMap:
    """Normalises a batch of texts with a vectorised trie traversal from every character."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields. A unit with the top bit set is a leaf and matches no byte.
        self._label = units & 0x800000FF
        self._accepts = units & 0x100 > 0
        self._jump = units >> 10 << np.where(units & 0x200, 8, 0)
        self._rule = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the normalised texts as UTF-8 bytes. Matches never cross text boundaries."""
        data, offsets = flat_bytes(texts)
        start, end, rule = self._longest_matches(data, offsets)
        selected = _select_leftmost_matches(start, end)
        start = start[selected]
        end = end[selected]
        rule = rule[selected]

        # For each input byte, the output length and the source offset to copy from.
        output_lengths = np.ones(len(data), np.int64)
        source_offsets = np.arange(len(data))
        match_index, position = expand_segments(end - start)
        output_lengths[start[match_index] + position] = 0
        output_lengths[start] = (
            self._terminators[np.searchsorted(self._terminators, rule)] - rule
        )
        source_offsets[start] = len(data) + rule
        byte_index, position = expand_segments(output_lengths)
        output = np.concatenate([data, self._replacements])[
            source_offsets[byte_index] + position
        ]
        return binary_array(output, lengths_to_offsets(output_lengths)[offsets])

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and rule of the longest match at each matching position."""
        ends, rules = np.zeros((2, len(data)), np.int64)
        start = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        state = np.full(len(start), self._jump[0])
        depth = 0
        while len(start):
            byte, depth = data[start + depth], depth + 1
            has_transition = self._label[state ^ byte] == byte
            start = start[has_transition]
            unit = (state ^ byte)[has_transition]
            state = unit ^ self._jump[unit]
            is_final = self._accepts[unit]
            ends[start[is_final]], rules[start[is_final]] = (
                start[is_final] + depth,
                self._rule[state[is_final]],
            )
            in_bounds = start + depth < text_ends[start]
            start, state = start[in_bounds], state[in_bounds]
        match_starts = np.flatnonzero(ends)
        return match_starts, ends[match_starts], rules[match_starts]


def _select_leftmost_matches(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a mask of leftmost non-overlapping matches. Loops over only the few overlaps."""
    selected = np.ones(len(start), bool)
    consumed_end = end.copy()
    for i in np.flatnonzero(start[1:] < np.maximum.accumulate(end)[:-1]) + 1:
        if start[i] < consumed_end[i - 1]:
            selected[i], consumed_end[i] = False, consumed_end[i - 1]
    return selected
