"""Tokenise documents and pack them into training sequences with little padding.

A document is split only if it exceeds the sequence length. The chunks are shuffled into groups of
bounded size, and each group is bin-packed independently using first-fit decreasing.
"""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from smeltery.llm import documents
from smeltery.llm.arrays import (
    binary_array,
    to_bytes_list,
    flat_bytes,
    lengths_to_offsets,
    expand_segments,
)
from smeltery.llm.tasks import Columns, map_blocks, map_partitions
from smeltery.llm.vocabularies import read_vocabulary
from smeltery.llm.word_cache import TOKEN_DTYPE, WordCache
from smeltery.runtime.session import get_shuffle_partitions

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_tokens", "padding")
_SEQUENCES_PER_TASK = 2**36


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split it into chunks that fit a sequence.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit). The tokenizer is a byte-level
    BPE file from the ``tokenizers`` library; it adds no special tokens.

    A null or empty text yields only ``eos_token_id``. Every row is chunked, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_path))
    encoder = docs.sparkSession.sparkContext.broadcast(_CachedEncoder(tokenizer))

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder.value.encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        doc_idx, chunk_idx = expand_segments(-(-doc_tokens // sequence_length))
        lengths = np.minimum(
            doc_tokens[doc_idx] - chunk_idx * sequence_length, sequence_length
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": chunk_idx * sequence_length,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": binary_array(
                np.insert(token_ids, offsets[1:], eos_token_id),
                lengths_to_offsets(lengths),
            ),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_blocks(
        docs.select(documents.doc_id(), documents.valid_text()), chunk_batch, schema
    )


def pack_pieces(
    chunks: DataFrame,
    document_count: int,
    sequence_length: int = 1024,
    group_size: int = 2**13,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` to a sequence, passing other columns through.

    Adds ``sequence_id``, the chunk's ``offset`` in it, and that sequence's ``sequence_tokens`` and
    ``padding``. A sequence is padded to ``sequence_length`` unless its length is a power of two.
    Sequence ids are unique but not consecutive. ``group_size`` chunks are packed at a time, and
    ``document_count``, which may be an estimate, prevents over-partitioning a small corpus.

    Chunks are partitioned round-robin, not by key, so duplicate rows and null ids cause no skew.
    """
    num_partitions = min(
        math.ceil(document_count / group_size),
        get_shuffle_partitions(chunks.sparkSession),
    )
    rows = chunks.select(
        xxhash64(lit(seed), "doc_id").alias("lot"),
        "start",
        "length",
        documents.carried(chunks),
    )
    shuffled = rows.repartition(max(num_partitions, 1)).sortWithinPartitions(
        "lot", "start", "length"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for group in _rebatch(group_size, batches):
            lengths = group["length"].to_numpy()
            sequence_idx, offsets = first_fit_decreasing(lengths, sequence_length)
            sequence_tokens = np.bincount(sequence_idx, lengths).astype(np.int64)[
                sequence_idx
            ]
            yield {
                "carried": group["carried"],
                "sequence_id": base_sequence_id + sequence_idx,
                "offset": offsets,
                "sequence_tokens": sequence_tokens,
                "padding": np.where(
                    np.bitwise_count(sequence_tokens) == 1,
                    0,
                    sequence_length - sequence_tokens,
                ),
            }
            base_sequence_id += sequence_idx.max() + 1

    schema = documents.build_passthrough_schema(
        rows, ", ".join(f"`{name}` long" for name in _PLACEMENT_COLUMNS)
    )
    return documents.restore_columns(
        map_partitions(shuffled, pack_partition, schema), chunks, *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame, pad_token_id: int = 0) -> DataFrame:
    """Return each sequence's padded ``ids``, with the ``doc_ids`` and ``offsets`` of its chunks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    padding = unhex(
        repeat(lit(TOKEN_DTYPE.type(pad_token_id).tobytes().hex()), col("padding"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_tokens: concat(acc, chunk_tokens)
    )
    return (
        packed.groupBy("sequence_id", col("padding").cast("int").alias("padding"))
        .agg(chunks)
        .select(
            "sequence_id",
            concat(token_ids, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the first bin that fits.

    The bins are the leaves of a tournament tree whose nodes store the maximum free capacity in their
    subtree, so one descent finds the first fit and one ascent updates the ancestors.
    """
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens exceeds the sequence length"
        )
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_capacity = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_capacity[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - free_capacity[node]
        free_capacity[node] -= length
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
    return bins, offsets


def _rebatch(
    batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``batch_size`` rows. The last includes any remainder, which packs poorly alone."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


class _CachedEncoder:
    """Encoder that runs the tokenizer only on words missing from the worker's cache."""

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        splits_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if tokenizer.normalizer or not splits_words or pre_tokenizer.add_prefix_space:
            raise ValueError(
                "the tokenizer must be byte-level, with no normaliser or added space"
            )
        added_tokens = tokenizer.get_added_tokens_decoder()
        if any(
            token.lstrip or token.rstrip or set(token.content) & set(" .,")
            for token in added_tokens.values()
        ):
            raise ValueError("the tokenizer's added tokens must not reach across words")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._cache = WordCache(b".,")
        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already uses all cores.
        return self._cache.encode(texts, self._encode_words)

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words, concatenating them where boundaries are preserved to cut per-input overhead."""
        data, byte_offsets = flat_bytes(pa.array(words, pa.binary()))
        segments = binary_array(
            data, byte_offsets[~self._cache.cuts(data)[byte_offsets]]
        ).cast(pa.string())
        inputs = segments.to_pylist()
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )
        if token_offsets[-1] != len(token_ids):
            raise ValueError("the tokenizer lacks a token for some byte")
        return to_bytes_list(binary_array(token_ids, token_offsets))
