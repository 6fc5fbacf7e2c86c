"""Group consecutive suffixes into runs, the records that are shuffled to the sorting tasks.

Only the first ``window`` bytes of a suffix are compared. Its *anchor* is the 16-byte substring of
that window with the smallest hash (a minimizer: Roberts et al., 2004). Equal windows have equal
anchors, so the anchor can serve as the leading digit of a radix sort. Unlike the leading bytes, it
is constant across many consecutive suffixes, which can therefore share one copy of their text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from smeltery.llm.arrays import (
    GOLDEN_RATIO,
    changes,
    flat_bytes,
    mix64,
    expand_segments,
)
from smeltery.llm.radix import (
    DIGIT_BYTES,
    digit_offsets,
    digit_view,
    find_equal_prefixes,
)

ANCHOR_BYTES = 2 * DIGIT_BYTES

# Suffixes are grouped into runs in chunks of this size so the working set fits in the CPU cache.
_CHUNK_BITS = 16
_CHUNK_SIZE = 2**_CHUNK_BITS


def run_dtype(window: int) -> np.dtype:
    return np.dtype(
        [
            ("doc_id", "<i8"),
            ("text_key", "<i4"),  # Distinguishes texts with the same doc_id.
            ("start", "<u4"),
            ("suffixes", "<u2"),
            ("anchor_at", "<u2"),
            ("data", "u1", 2 * window - ANCHOR_BYTES),
        ]
    )


def mean_run_length(window: int) -> float:
    return (window - ANCHOR_BYTES + 2) / 2


def generate_runs(
    block: pa.RecordBatch, window: int, wave: int = 0, waves: int = 1
) -> Iterator[np.ndarray]:
    """Yield the runs in a block of documents whose anchors hash to the given wave."""
    data, offsets = flat_bytes(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    text_keys = block["text_key"].to_numpy()
    bounds = np.union1d(offsets, offsets - window + 1)
    dtype = run_dtype(window)
    width = dtype["data"].shape[0]
    for base in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk = data[base : base + _CHUNK_SIZE + window - 1]
        anchor_pos = _find_anchor_positions(chunk, window)
        is_run_start = changes(anchor_pos)
        is_run_start[
            bounds[slice(*np.searchsorted(bounds, [base, base + len(anchor_pos)]))]
            - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(starts, append=len(anchor_pos))
        doc_idx = np.searchsorted(offsets, base + starts, "right") - 1
        keep_mask = base + starts + window <= offsets[doc_idx + 1]
        keep_mask &= (
            _hash_slices(chunk, anchor_pos[starts], ANCHOR_BYTES) >> np.uint64(48)
        ) % waves == wave
        starts = starts[keep_mask]
        run_lengths = run_lengths[keep_mask]
        doc_idx = doc_idx[keep_mask]

        runs = np.empty(len(starts), dtype)
        runs["doc_id"], runs["text_key"] = doc_ids[doc_idx], text_keys[doc_idx]
        runs["start"], runs["suffixes"] = base + starts - offsets[doc_idx], run_lengths
        runs["anchor_at"] = anchor_pos[starts] - starts
        runs["data"] = _padded_slices(chunk, starts, run_lengths + window - 1, width)
        yield runs


def anchor_hashes(runs: np.ndarray) -> np.ndarray:
    return _hash_slices(
        runs.view(np.uint8), _data_starts(runs) + runs["anchor_at"], ANCHOR_BYTES
    )


def window_hashes(runs: np.ndarray, window: int) -> np.ndarray:
    """Hash the first window of each run."""
    return _hash_slices(runs.view(np.uint8), _data_starts(runs), window)


def find_duplicate_suffixes(
    runs: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find suffixes whose window also occurs in a document with a smaller ``doc_id``.

    Returns their run indices and their offsets within those runs, in sorted order.
    """
    _, anchor_ids, anchor_counts = np.unique(
        anchor_hashes(runs), return_inverse=True, return_counts=True
    )
    run_idx, suffix_offsets = expand_segments(
        np.where(anchor_counts[anchor_ids] > 1, runs["suffixes"], 0)
    )
    leading_digit = (anchor_ids * window + runs["anchor_at"])[run_idx] - suffix_offsets
    starts = _data_starts(runs)[run_idx] + suffix_offsets
    match_idx, is_group_start = find_equal_prefixes(
        runs.view(np.uint8), starts, leading_digit, window
    )
    doc_ids = runs["doc_id"][run_idx[match_idx]]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    duplicate_idx = np.sort(match_idx[doc_ids > min_doc_ids])
    return run_idx[duplicate_idx], suffix_offsets[duplicate_idx]


def to_single_suffix_runs(
    runs: np.ndarray, run_idx: np.ndarray, suffix_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Create a separate run for each selected suffix."""
    result = runs[run_idx]
    result["start"] += suffix_offsets.astype(np.uint32)
    result["anchor_at"] -= suffix_offsets.astype(np.uint16)
    result["suffixes"] = 1
    starts = _data_starts(runs)[run_idx] + suffix_offsets
    lengths = np.full(len(run_idx), window)
    result["data"] = _padded_slices(
        runs.view(np.uint8), starts, lengths, runs["data"].shape[1]
    )
    return result


def _find_anchor_positions(data: np.ndarray, window: int) -> np.ndarray:
    """Return the start position of each window's anchor, choosing the leftmost on hash ties."""
    digits = digit_view(data).astype(np.uint64)
    sort_keys = (
        digits[:-DIGIT_BYTES] * GOLDEN_RATIO + digits[DIGIT_BYTES:]
    ) * GOLDEN_RATIO
    sort_keys &= ~np.uint64(2 * _CHUNK_SIZE - 1)
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    num_covered = 1
    num_candidates = window - ANCHOR_BYTES + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        num_covered += step
    return (sort_keys & np.uint64(2 * _CHUNK_SIZE - 1)).view(np.int64)


def _hash_slices(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    digit_at = digit_view(data)
    for offset in digit_offsets(length):
        hashes = mix64(hashes + digit_at[starts + offset])
    return hashes


def _data_starts(runs: np.ndarray) -> np.ndarray:
    return np.arange(len(runs)) * runs.itemsize + runs.dtype.fields["data"][1]


def _padded_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return slices zero-padded to ``width``. Shuffle compression makes the padding nearly free."""
    slices = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return slices * (
        np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    )
