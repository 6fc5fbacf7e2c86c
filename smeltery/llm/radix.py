"""Depth-limited most-significant-digit radix sort of suffixes."""

import numpy as np

from smeltery.llm.arrays import changes

DIGIT_BYTES = 8


def digit_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the digit at each byte offset, big-endian to preserve lexicographic order."""
    return np.ndarray((max(len(data) - DIGIT_BYTES + 1, 0),), ">u8", data, strides=(1,))


def digit_offsets(depth: int) -> list[int]:
    """Return the byte offset of each digit in a prefix. The last two digits may overlap."""
    return [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]


def find_equal_prefixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first ``depth`` bytes and return the ties.

    Each pass splits the buckets on the next digit. A suffix in a singleton bucket is fully sorted
    and is dropped from later passes. Returns the remaining suffixes in sorted order, as indices
    into ``starts``, and a mask marking the start of each group of equal prefixes.
    """
    digit_at = digit_view(data)
    indices = np.argsort(buckets)
    indices, is_group_start = _drop_singletons(indices, changes(buckets[indices]))
    for offset in digit_offsets(depth):
        digits = digit_at[starts[indices] + offset].astype(np.uint64)
        is_split_point = changes(digits) & ~is_group_start
        if not is_split_point.any():
            continue
        group_ids = np.cumsum(is_group_start)
        to_sort = np.flatnonzero(
            np.isin(group_ids, group_ids[is_split_point], kind="table")
        )
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        indices[to_sort], digits[to_sort] = indices[order], digits[order]
        indices, is_group_start = _drop_singletons(
            indices, is_group_start | changes(digits)
        )
    return indices, is_group_start


def _drop_singletons(
    indices: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_ties = ~(is_group_start & np.roll(is_group_start, -1))
    return indices[has_ties], is_group_start[has_ties]
