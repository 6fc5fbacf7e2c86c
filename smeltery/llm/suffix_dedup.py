"""Remove passages that already occur in an earlier document, using a depth-limited suffix sort.

All suffixes in the corpus are radix-sorted, most significant digit first, on their first
``window`` bytes only. The remaining ties are exactly the duplicate windows: the sort compares
bytes, and hashes are used only for partitioning.

The Spark shuffle performs the pass over the leading digit (see :mod:`smeltery.llm.suffix_runs`),
and tasks run the remaining passes on a few buckets at a time. Shuffle volume is about four times
the text size, so it is split into waves, each deleting its shuffle files before the next starts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, length, xxhash64

from smeltery.llm import documents, suffix_runs
from smeltery.llm.arrays import (
    binary_array,
    changes,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    expand_segments,
)
from smeltery.llm.tasks import Columns, map_blocks, map_partitions, iter_text_blocks
from smeltery.operators.frames import union_all
from smeltery.runtime.scratch import materialise
from smeltery.runtime.session import overridden, get_shuffle_partitions

MAX_WINDOW = 4096

# Small buckets balance the load across tasks. Each task sorts many buckets at once.
_BUCKET_BYTES = 2**16
_SORT_BYTES = 2**22

# An anchor is a hot key if its run count reaches half the per-task average, clamped to these bounds.
_MIN_CROWDED_RUNS = 2**10
_MAX_CROWDED_RUNS = 2**16
_SAMPLED_RUNS_OF_CROWD = 32
_HOT_ANCHOR_FILTER_WORDS = 2**20

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A span is packed into one integer: start in the high 32 bits, end in the low 32 bits.
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("text_key", "<i4"), ("span", "<i8")])


def remove_duplicate_passages(
    docs: DataFrame, window: int = 50, whole_characters: bool = False, waves: int = 3
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns every row, with ``text`` replaced by ``kept`` (the remaining UTF-8 bytes, as binary)
    and ``spans`` (the maximal removed ranges, as ``start`` and ``end`` byte offsets). Windows are
    matched against the original input and never cross document boundaries. ``whole_characters``
    widens the spans so that ``kept`` stays valid UTF-8. Increasing ``waves`` reduces disk usage
    at the cost of more corpus scans.

    Nothing is removed from null, empty or short texts, and passages repeated only within one
    document are preserved. Rows with the same id are not deduplicated against each other. Rows
    with a null id are excluded from matching and keep their full text.
    """
    if not suffix_runs.ANCHOR_BYTES <= window <= MAX_WINDOW:
        raise ValueError(
            f"window must be {suffix_runs.ANCHOR_BYTES} to {MAX_WINDOW} bytes"
        )
    input_df = docs.select(
        documents.doc_id(),
        F.hash(documents.text_bytes()).alias("text_key"),
        documents.text_bytes(),
        documents.carried(docs),
    )
    spans = _find_duplicate_spans(
        input_df.filter("doc_id IS NOT NULL").drop("carried"), window, waves
    )
    deduplicated = map_blocks(
        input_df.join(spans, ["doc_id", "text_key"], "left"),
        lambda block: _remove_spans(block, whole_characters),
        documents.build_passthrough_schema(
            input_df, "kept binary, spans array<struct<start: long, end: long>>"
        ),
    )
    return documents.restore_columns(deduplicated, docs, "kept", "spans")


def _find_duplicate_spans(texts: DataFrame, window: int, waves: int) -> DataFrame:
    """Return the possibly overlapping spans of duplicate windows for each text that has any."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    runs_per_wave = total_bytes / suffix_runs.mean_run_length(window) / waves
    num_buckets = math.ceil(
        (runs_per_wave + 1) * suffix_runs.run_dtype(window).itemsize / _BUCKET_BYTES
    )
    hot_anchors_bc = _build_hot_anchor_filter(
        texts, window, runs_per_wave / get_shuffle_partitions(spark) / 2
    )

    span_dfs = []
    for wave in range(waves):
        shuffle_pass = _ShufflePass(
            window, wave, waves, num_buckets, _SORT_BYTES, hot_anchors_bc
        )
        bucketed = map_partitions(
            texts, shuffle_pass.deal, "bucket long, run binary, settled binary"
        )
        shuffled = bucketed.repartition("bucket").sortWithinPartitions("bucket")
        spans = map_partitions(
            shuffled, shuffle_pass.sort, "doc_id long, text_key int, span long"
        )
        with overridden(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            span_dfs.append(materialise(spans))
    return (
        union_all(span_dfs)
        .groupBy("doc_id", "text_key")
        .agg(collect_set("span").alias("spans"))
    )


def _build_hot_anchor_filter(
    texts: DataFrame, window: int, skew_threshold: float
) -> Broadcast:
    """Broadcast the non-zero words of a fixed-size bitmap of anchors too frequent for one task.

    Frequencies are estimated from a sample. An incorrect bit affects partitioning, not the result.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            for runs in suffix_runs.generate_runs(block, window):
                yield {"anchor": suffix_runs.anchor_hashes(runs).view(np.int64)}

    clamped_threshold = min(max(skew_threshold, _MIN_CROWDED_RUNS), _MAX_CROWDED_RUNS)
    sample_modulus = round(clamped_threshold / _SAMPLED_RUNS_OF_CROWD)
    sample = texts.filter(xxhash64("doc_id", "text_key") % sample_modulus == 0)
    bitmap_words = (
        map_partitions(sample, extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
        .filter(col("count") >= _SAMPLED_RUNS_OF_CROWD)
        .groupBy(expr(f"shiftright(anchor, 6) & {_HOT_ANCHOR_FILTER_WORDS - 1}"))
        .agg(expr("bit_or(shiftleft(1L, int(anchor & 63)))"))
        .toArrow()
    )
    return texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in bitmap_words.columns]
    )


@dataclass(frozen=True)
class _ShufflePass:
    """The map and reduce sides of the shuffle for one wave's subset of anchors."""

    window: int
    number: int
    waves: int
    buckets: int
    sort_bytes: int
    crowded: Broadcast

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Generate runs from a partition's texts and bucket them by anchor hash."""
        hot_anchor_filter = np.zeros(_HOT_ANCHOR_FILTER_WORDS, np.int64)
        np.put(hot_anchor_filter, *self.crowded.value)
        chunks = (
            runs
            for block in iter_text_blocks(batches)
            for runs in suffix_runs.generate_runs(
                block, self.window, self.number, self.waves
            )
        )
        for runs in _coalesce_chunks(chunks, self.sort_bytes):
            hashes = suffix_runs.anchor_hashes(runs).view(np.int64)
            bitmap_words = hot_anchor_filter[(hashes >> 6) % _HOT_ANCHOR_FILTER_WORDS]
            is_hot = (bitmap_words >> (hashes & 63) & 1).astype(bool)
            if is_hot.any():
                yield from self._deal_crowd(runs[is_hot])
                runs, hashes = runs[~is_hot], hashes[~is_hot]
            yield self._rows(runs, hashes)

    def _deal_crowd(self, runs: np.ndarray) -> Iterator[Columns]:
        """Find duplicates in hot-anchor runs map-side, then bucket the rest by full-window hash."""
        run_idx, suffix_offsets = suffix_runs.find_duplicate_suffixes(runs, self.window)
        duplicate_spans = _suffixes_to_spans(
            runs, run_idx, suffix_offsets, self.window
        ).tobytes()
        yield {
            "bucket": runs["doc_id"][:1].copy(),
            "run": [None],
            "settled": [duplicate_spans],
        }
        duplicate_idx = lengths_to_offsets(runs["suffixes"])[run_idx] + suffix_offsets
        unresolved_suffixes = np.delete(
            expand_segments(runs["suffixes"]), duplicate_idx, axis=1
        )
        num_chunks = 1 + unresolved_suffixes.shape[1] * runs.itemsize // self.sort_bytes
        for run_idx, suffix_offsets in np.array_split(
            unresolved_suffixes, num_chunks, axis=1
        ):
            single_suffix_runs = suffix_runs.to_single_suffix_runs(
                runs, run_idx, suffix_offsets, self.window
            )
            hashes = suffix_runs.window_hashes(single_suffix_runs, self.window)
            yield self._rows(single_suffix_runs, hashes.view(np.int64))

    def _rows(self, runs: np.ndarray, hashes: np.ndarray) -> Columns:
        packed = binary_array(runs, np.arange(len(runs) + 1))
        return {
            "bucket": hashes % self.buckets,
            "run": packed,
            "settled": pa.nulls(len(runs)),
        }

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Sort a partition's buckets in batches and yield the spans of duplicate windows."""
        dtype = suffix_runs.run_dtype(self.window)
        buffer = bytearray()
        bucket_chunks = []
        flush_threshold = self.sort_bytes
        for batch in batches:
            if batch["settled"].null_count < len(batch):
                yield _spans_to_columns(
                    flat_bytes(batch["settled"])[0].view(_SPAN_DTYPE)
                )
            buffer += flat_bytes(batch["run"])[0].data
            bucket_chunks.append(
                batch["bucket"].filter(batch["run"].is_valid()).to_numpy()
            )
            if len(buffer) > flush_threshold:
                runs = np.frombuffer(buffer, dtype)
                bucket_ids = np.concatenate(bucket_chunks)
                spans, is_unresolved = self._settle(runs)
                yield spans
                # The rest of the last bucket only needs comparing with the first occurrences so far.
                carry_over = is_unresolved & (bucket_ids == bucket_ids[-1])
                buffer = bytearray(runs[carry_over].tobytes())
                bucket_chunks = [bucket_ids[carry_over]]
                flush_threshold = max(self.sort_bytes, 2 * len(buffer))
        if buffer:
            yield self._settle(np.frombuffer(buffer, dtype))[0]

    def _settle(self, runs: np.ndarray) -> tuple[Columns, np.ndarray]:
        """Return duplicate spans and a mask of runs with a suffix not yet known to be a duplicate."""
        run_idx, suffix_offsets = suffix_runs.find_duplicate_suffixes(runs, self.window)
        is_unresolved = np.bincount(run_idx, minlength=len(runs)) < runs["suffixes"]
        return (
            _spans_to_columns(
                _suffixes_to_spans(runs, run_idx, suffix_offsets, self.window)
            ),
            is_unresolved,
        )


def _coalesce_chunks(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate small run arrays into arrays of at least ``size`` bytes; the last may be smaller."""
    buffer = bytearray()
    for runs in chunks:
        buffer += runs.view(np.uint8).data
        if len(buffer) >= size:
            yield np.frombuffer(buffer, runs.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, runs.dtype)


def _suffixes_to_spans(
    runs: np.ndarray, run: np.ndarray, suffix_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the byte span covered by each group of consecutive suffixes."""
    group_starts = np.flatnonzero(
        changes(run, suffix_offsets - np.arange(len(suffix_offsets)))
    )
    starts = runs["start"][run[group_starts]] + suffix_offsets[group_starts]
    spans = np.empty(len(group_starts), _SPAN_DTYPE)
    spans["doc_id"], spans["text_key"] = (
        runs["doc_id"][run[group_starts]],
        runs["text_key"][run[group_starts]],
    )
    spans["span"] = (
        starts << 32 | starts + np.diff(group_starts, append=len(run)) + window - 1
    )
    return spans


def _spans_to_columns(spans: np.ndarray) -> Columns:
    return {name: spans[name].copy() for name in _SPAN_DTYPE.names}


def _remove_spans(block: pa.RecordBatch, whole_characters: bool) -> Columns:
    data, offsets = flat_bytes(block["text"])
    packed = block["spans"].flatten().to_numpy()
    doc_idx, _ = expand_segments(block["spans"].value_lengths().fill_null(0).to_numpy())
    packed = packed[np.lexsort((packed, doc_idx))]
    starts = offsets[doc_idx] + (packed >> 32)
    ends = offsets[doc_idx] + (packed & 0xFFFFFFFF)
    if whole_characters:
        starts = _to_character_boundary(data, starts, offsets[doc_idx], -1)
        ends = _to_character_boundary(data, ends, offsets[doc_idx + 1], 1)

    ends = np.maximum.accumulate(ends)
    is_new_span = changes(doc_idx) | (starts > np.roll(ends, 1))
    doc_idx = doc_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    return {
        "carried": block["carried"],
        "kept": binary_array(
            remaining_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        "spans": list_array(spans, span_offsets),
    }


def _to_character_boundary(
    data: np.ndarray, positions: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    """Align positions to UTF-8 character boundaries by skipping up to 3 continuation bytes."""
    for _ in range(3):
        is_continuation = (positions != limits) & (
            data.take(positions, mode="clip") & 0xC0 == 0x80
        )
        positions = positions + step * is_continuation
    return positions
