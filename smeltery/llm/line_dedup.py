"""Remove boilerplate by deduplicating lines that occur in many documents.

Lines are counted by 128-bit hash. The distinct hashes are sharded, and in each shard a minimal
perfect hash indexes three arrays: a fingerprint, a count and the id of the document that keeps the
line. Documents probe those arrays, so line text is never joined or shuffled. A line unique to one
document needs no slot, since a fingerprint mismatch already identifies it as unique.

The most frequent lines, up to a fixed limit, form *resident* shards that are broadcast to every
task. Any remaining duplicate lines form *remote* shards, and hashes that miss the resident shards
are shuffled to them. Hot keys are always resident, so they cannot skew a remote shard.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, length, lit, pmod

from smeltery.llm import documents
from smeltery.llm.arrays import changes
from smeltery.llm.perfect_hash import PerfectHash
from smeltery.llm.tasks import Columns, map_blocks, map_groups
from smeltery.operators.frames import union_all
from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialise

_LINES_PER_SHARD = 2**16
_PROBES_PER_SHARD = 2**19
_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_SHARD_DTYPES = {
    "level_sizes": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}


def remove_duplicate_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    resident_lines: int = 2**20,
) -> DataFrame:
    """Remove each frequent line from all documents containing it except the one with the max id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A to Z. A line is frequent if it has at least ``min_length`` code points and occurs
    in at least ``min_documents`` documents. Returns every row, with the remaining lines as its
    ``text``, plus ``n_lines`` (before removal) and ``n_dropped``. ``resident_lines`` caps the
    broadcast size, at 21 bytes per line, and does not affect the result.

    A null or empty text counts as one empty line. Every row counts as a document, including
    duplicates, and all rows with the largest id keep the line. A null id sorts before any other.
    """
    prepared_docs = docs.select(
        coalesce(documents.doc_id(), lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        documents.row_key(),
        documents.text_bytes(),
        documents.carried(docs),
    )
    rule = _LineDedupRule(min_length, min_documents)
    counts = materialise(_count_lines(prepared_docs.select("doc_id", "text"), rule))
    tiers = _plan_tiers(counts, resident_lines)
    is_resident = col("documents") >= tiers.resident_from
    shards = _build_shards(counts.filter(is_resident), tiers.resident_shards).collect()
    resident_index = docs.sparkSession.sparkContext.broadcast(
        _LineIndex(tiers.resident_shards, (shard.asDict() for shard in shards))
    )
    if tiers.remote_shards:
        remote_counts = counts.filter(~is_resident & (col("documents") > 1))
        remote_drops = _probe_remote(
            prepared_docs, remote_counts, tiers.remote_shards, resident_index, rule
        )
        prepared_docs = lookup_join(
            prepared_docs, remote_drops, "row_key", "row_key", "left"
        )
    else:
        prepared_docs = prepared_docs.withColumn(
            "dropped", lit(None).cast("array<int>")
        )

    def deduplicate_block(block: pa.RecordBatch) -> Columns:
        row_indices, line_numbers, hashes = rule.hash_lines(block)
        drop_mask = rule.drops(
            block["doc_id"].to_numpy()[row_indices], *resident_index.value.probe(hashes)
        )
        dropped_lines = [set(numbers or ()) for numbers in block["dropped"].to_pylist()]
        for row_index, line_number in zip(
            row_indices[drop_mask].tolist(), line_numbers[drop_mask].tolist()
        ):
            dropped_lines[row_index].add(line_number)
        texts = block["text"].to_pylist()
        return {
            "carried": block["carried"],
            "text": list(map(_drop_lines, texts, dropped_lines)),
            "n_lines": [text.count(b"\n") + 1 for text in texts],
            "n_dropped": list(map(len, dropped_lines)),
        }

    schema = documents.build_passthrough_schema(
        prepared_docs, "text binary, n_lines long, n_dropped long"
    )
    deduplicated = map_blocks(prepared_docs, deduplicate_block, schema).withColumn(
        "text", col("text").cast("string")
    )
    return documents.restore_columns(deduplicated, docs, "text", "n_lines", "n_dropped")


@dataclass(frozen=True)
class _LineDedupRule:
    min_length: int
    min_documents: int

    def hash_lines(
        self, block: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, line number and hash of each line that meets ``min_length``."""
        positions, digests = [], []
        for row_index, text in enumerate(block["text"].to_pylist()):
            for line_number, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if len(key.decode(errors="replace")) >= self.min_length:
                    positions += row_index, line_number
                    digests.append(xxhash.xxh3_128_digest(key))
        row_indices, line_numbers = np.array(positions, np.int32).reshape(-1, 2).T
        return (
            row_indices,
            line_numbers,
            np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
        )

    def drops(
        self, doc_ids: np.ndarray, counts: np.ndarray, keepers: np.ndarray
    ) -> np.ndarray:
        return (counts >= max(self.min_documents, 1)) & (doc_ids != keepers)


class _LineIndex:
    """An in-memory lookup index over some or all shards of one tier."""

    def __init__(self, shard_count: int, serialised_shards: Iterable[Mapping]):
        self._shard_count = shard_count
        self._shards = {}
        for shard in serialised_shards:
            level_sizes, words, *arrays = (
                np.frombuffer(shard[name], dtype)
                for name, dtype in _SHARD_DTYPES.items()
            )
            self._shards[shard["shard"]] = PerfectHash(level_sizes, words), *arrays

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's document count (0 if not indexed) and largest document id."""
        results = np.zeros((2, len(hashes)), np.int64)
        shard_ids = _get_shard_ids(hashes, self._shard_count)
        for shard_id, (
            perfect_hash,
            fingerprints,
            counts,
            keepers,
        ) in self._shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            slots = perfect_hash.slots(hashes[indices])
            is_match = (slots >= 0) & (fingerprints[slots] == hashes[indices, 1])
            results[:, indices[is_match]] = (
                counts[slots[is_match]],
                keepers[slots[is_match]],
            )
        return results[0], results[1]


@dataclass(frozen=True)
class _TierPlan:
    resident_from: int
    resident_shards: int
    remote_shards: int


def _count_lines(texts: DataFrame, rule: _LineDedupRule) -> DataFrame:
    def hash_distinct_lines(block: pa.RecordBatch) -> Columns:
        row_indices, _, hashes = rule.hash_lines(block)
        order = np.lexsort((*hashes.T, row_indices))
        distinct_indices = order[changes(row_indices[order], *hashes[order].T)]
        return {
            "doc_id": block["doc_id"].take(row_indices[distinct_indices]),
            **_hashes_to_columns(hashes[distinct_indices]),
        }

    return (
        map_blocks(
            texts, hash_distinct_lines, "doc_id long, hash long, fingerprint long"
        )
        .groupBy("hash", "fingerprint")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    )


def _plan_tiers(counts: DataFrame, resident_lines: int) -> _TierPlan:
    """Split tiers at the lowest power-of-two document count that respects ``resident_lines``."""
    histogram = (
        counts.groupBy((length(F.bin("documents")) - 1).alias("power"))
        .agg(count("*").alias("lines"), F.sum("documents").alias("probes"))
        .collect()
    )

    def count_lines_at_or_above(power: int) -> int:
        return sum(bucket.lines for bucket in histogram if bucket.power >= power)

    power = next(
        power
        for power in range(1, 63)
        if count_lines_at_or_above(power) <= resident_lines
    )
    remote_probe_count = sum(
        bucket.probes for bucket in histogram if bucket.power < power
    )
    return _TierPlan(
        resident_from=2**power,
        resident_shards=1 + count_lines_at_or_above(power) // _LINES_PER_SHARD,
        remote_shards=(
            math.ceil(remote_probe_count / _PROBES_PER_SHARD) if power > 1 else 0
        ),
    )


def _build_shards(counts: DataFrame, shard_count: int) -> DataFrame:
    def build_shard(lines: pa.RecordBatch) -> Columns:
        hashes = _columns_to_hashes(lines)
        perfect_hash = PerfectHash.build(hashes)
        slot_order = np.argsort(perfect_hash.slots(hashes))
        arrays = {
            "level_sizes": perfect_hash.level_sizes,
            "words": perfect_hash.words,
            "fingerprints": hashes[slot_order, 1],
            "counts": np.minimum(lines["documents"].to_numpy()[slot_order], 2**32 - 1),
            "keepers": lines["keeper"].to_numpy()[slot_order],
        }
        return {"shard": lines["shard"][:1]} | {
            name: [arrays[name].astype(dtype).tobytes()]
            for name, dtype in _SHARD_DTYPES.items()
        }

    schema = ", ".join(["shard long", *(f"{name} binary" for name in _SHARD_DTYPES)])
    sharded = counts.withColumn("shard", pmod("hash", shard_count))
    return map_groups(sharded, ["shard"], build_shard, schema)


def _probe_remote(
    docs: DataFrame,
    counts: DataFrame,
    shard_count: int,
    resident_index: Broadcast,
    rule: _LineDedupRule,
) -> DataFrame:
    """Probe the remote shards and return the ``dropped`` line numbers for each row key."""

    def build_probes(block: pa.RecordBatch) -> Columns:
        row_indices, line_numbers, hashes = rule.hash_lines(block)
        is_miss = resident_index.value.probe(hashes)[0] == 0
        return {
            "shard": _get_shard_ids(hashes[is_miss], shard_count),
            "row_key": block["row_key"].take(row_indices[is_miss]),
            "doc_id": block["doc_id"].take(row_indices[is_miss]),
            "number": line_numbers[is_miss],
            **_hashes_to_columns(hashes[is_miss]),
        }

    def probe_shard(group: pa.RecordBatch) -> Columns:
        index_row_count = group["number"].null_count
        index = _LineIndex(shard_count, group[:index_row_count].to_pylist())
        probes = group[index_row_count:]
        drop_mask = rule.drops(
            probes["doc_id"].to_numpy(), *index.probe(_columns_to_hashes(probes))
        )
        return {name: probes[name].filter(drop_mask) for name in ("row_key", "number")}

    schema = "shard long, row_key string, doc_id long, number int, hash long, fingerprint long"
    remote_probes = map_blocks(docs.drop("carried"), build_probes, schema)
    shards_and_probes = union_all([_build_shards(counts, shard_count), remote_probes])
    dropped_lines = map_groups(
        shards_and_probes,
        ["shard"],
        probe_shard,
        "row_key string, number int",
        ["number"],
    )
    return dropped_lines.groupBy("row_key").agg(collect_set("number").alias("dropped"))


def _hashes_to_columns(hashes: np.ndarray) -> Columns:
    return dict(zip(("hash", "fingerprint"), hashes.view(np.int64).T.copy()))


def _columns_to_hashes(lines: pa.RecordBatch) -> np.ndarray:
    halves = [lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()]
    return np.column_stack(halves).view(np.uint64)


def _get_shard_ids(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    return hashes.view(np.int64)[:, 0] % shard_count


def _drop_lines(text: bytes, numbers: set[int]) -> bytes:
    if not numbers:
        return text
    return b"\n".join(
        line for i, line in enumerate(text.split(b"\n")) if i not in numbers
    )
