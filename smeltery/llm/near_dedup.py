"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts that share a signature band land in the same bucket, and
get an edge if their exact similarity meets the threshold. The classes are the connected components.

Candidate pairs are never materialised, and bucket sizes are not capped. Texts are compared within
*tiles* (a left and a right block of bounded size), which emit only edges that merge components.
There are two passes:

1. Compare each text with its pivot, the smallest node that shares a bucket with it. This takes
   linear time and connects most of any duplicate cluster, however large.
2. Compare all pairs in buckets that still span several components, except pairs within the largest
   component. Heavily overlapping buckets are merged first, so that a cluster is not tiled again
   for every band. These tiles are prefiltered by signature, so only likely matches need their text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from smeltery.llm import documents
from smeltery.llm.arrays import binary_array, flat_bytes
from smeltery.llm.probminhash import SLOT_DTYPE, Bags
from smeltery.llm.tasks import Columns, map_blocks, map_groups
from smeltery.operators.components import connected_components, with_root
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialise, scratch_space

# Target bytes of text per tile side. Short texts count as the minimum size, to bound the row count.
_SIDE_BYTES = 2**20
_MIN_TEXT_BYTES = 2**11

# Skip pairs whose signature agreement is more than this many standard deviations below the threshold.
_PREFILTER_STDDEVS = 5


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    Shingles are weighted by their counts. With the defaults, the LSH false negative rate is 1 in
    17,000 for a pair exactly at the threshold, and 1 in four million at a similarity of 0.85.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 32
    slots_per_band: int = 6

    @property
    def slots(self) -> int:
        return self.bands * self.slots_per_band


def find_near_duplicate_classes(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size``.

    Case and whitespace are normalised, so null, empty and blank texts form one class. A text
    shorter than one shingle matches only texts with the same words. Duplicate rows are all
    returned. Rows with a null id are clustered like any other; a class containing only such rows
    has a null ``class_id``. Other columns are ignored.
    """
    return _assign_classes(docs, rule).selectExpr(
        "doc_id", "leader.doc_id AS class_id", "class_size"
    )


def remove_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep one full row with the smallest id per class of :func:`find_near_duplicate_classes`."""
    leader_keys = (
        _assign_classes(docs, rule)
        .filter("row_key = leader.row_key")
        .select("row_key")
        .distinct()
    )
    rows = docs.select(documents.row_key(), "text", documents.carried(docs))
    deduplicated = rows.dropDuplicates(["row_key"]).join(leader_keys, "row_key")
    return documents.restore_columns(deduplicated, docs, "text")


def _assign_classes(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    rows = docs.select(documents.row_key(), documents.doc_id(), documents.valid_text())
    with scratch_space(docs.sparkSession) as persist_result:
        sketches = materialise(_compute_sketches(rows, rule))
        distinct_texts = aggregate_by_key(
            sketches,
            ["digest"],
            first_row="min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))",
            copies="count(*)",
            bytes="max(bytes)",
            signature="any_value(signature)",
        )
        nodes = materialise(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )
        members = with_root(
            nodes, _find_components(rows, nodes, rule), "node", "component"
        )
        members = materialise(
            members.select("digest", "first_row", "copies", "component")
        )
        classes = aggregate_by_key(
            members, ["component"], leader="min(first_row)", class_size="sum(copies)"
        )
        classes_by_digest = lookup_join(members, classes, "component", "component")
        assignments = lookup_join(sketches, classes_by_digest, "digest", "digest")
        return persist_result(
            assignments.select("row_key", "doc_id", "leader", "class_size")
        )


def _compute_sketches(rows: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        signatures = Bags.of(batch["text"], rule.words_per_shingle).signatures(
            rule.slots
        )
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return {
            "row_key": batch["row_key"],
            "doc_id": batch["doc_id"],
            "digest": list(map(xxhash.xxh3_128_hexdigest, texts)),
            "bytes": [max(len(text), _MIN_TEXT_BYTES) for text in texts],
            "signature": binary_array(
                signatures.ravel(), np.arange(len(batch) + 1) * rule.slots
            ),
        }

    schema = "row_key string, doc_id long, digest string, bytes long, signature binary"
    return map_blocks(rows, sketch_batch, schema)


def _find_components(
    rows: DataFrame, nodes: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    memberships = materialise(_find_candidate_buckets(nodes, rule))
    pivots = aggregate_by_key(memberships, ["node"], pivot="min(pivot)")
    candidate_nodes = nodes.select(
        "node", "first_row.row_key", "bytes", "signature"
    ).join(pivots, "node")
    candidate_rows = lookup_join(
        rows.drop("doc_id"), candidate_nodes, "row_key", "row_key"
    )
    candidates = materialise(candidate_rows.drop("row_key").dropDuplicates(["node"]))

    first_pass = connected_components(
        materialise(_verify_candidates(_build_pivot_tiles(candidates), rule))
    )
    unresolved = _merge_pooled_buckets(
        materialise(
            _filter_unresolved_buckets(
                with_root(memberships, first_pass, "node", "component")
            )
        )
    )
    tiles = _build_bucket_tiles(
        materialise(unresolved), candidates.select("node", "signature")
    )
    prefiltered = _screen(tiles, rule)
    prefiltered = lookup_join(
        prefiltered, candidates.select("node", "signature", "text"), "node", "node"
    )
    edges = materialise(_verify_candidates(prefiltered, rule))
    return (
        first_pass if edges.isEmpty() else connected_components(edges.union(first_pass))
    )


def _find_candidate_buckets(nodes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return a row per node and non-singleton bucket, with the bucket's smallest node as ``pivot``."""
    band_bytes = rule.slots_per_band * SLOT_DTYPE.itemsize
    memberships = nodes.selectExpr(
        "*", f"explode(sequence(0, {rule.bands - 1})) AS band"
    ).selectExpr(
        "node",
        "bytes",
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = aggregate_by_key(
        memberships, ["bucket"], pivot="min(node)", texts="count(*)"
    )
    return lookup_join(
        memberships, buckets.filter("texts > 1").drop("texts"), "bucket", "bucket"
    )


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles with a pivot on the left and a block of the texts assigned to it on the right."""
    members = candidates.select("node", "pivot", "bytes").filter("node <> pivot")
    side_counts = aggregate_by_key(
        members, ["pivot"], sides=f"ceil(sum(bytes) / {_SIDE_BYTES})"
    )
    right = lookup_join(members, side_counts, "pivot", "pivot").selectExpr(
        "node", "pivot", "pmod(xxhash64(node), sides) AS side"
    )
    left = side_counts.selectExpr(
        "pivot AS node", "pivot", "explode(sequence(0, sides - 1)) AS side"
    )
    tiles = left.union(right).selectExpr(
        "xxhash64(pivot, side) AS tile",
        "0 AS band",
        "node",
        "node AS component",
        "node = pivot AS on_left",
        "node <> pivot AS on_right",
    )
    return lookup_join(
        tiles, candidates.select("node", "signature", "text"), "node", "node"
    )


def _filter_unresolved_buckets(memberships: DataFrame) -> DataFrame:
    """Keep rows of buckets spanning several components. ``pool`` is their texts' smallest pivot."""
    buckets = aggregate_by_key(
        with_columns(memberships, pivot="min(pivot) OVER (PARTITION BY node)"),
        ["bucket"],
        pool="min(pivot)",
        is_mixed="min(component) <> max(component)",
    )
    return lookup_join(
        memberships, buckets.filter("is_mixed"), "bucket", "bucket"
    ).drop("pivot", "is_mixed")


def _merge_pooled_buckets(memberships: DataFrame) -> DataFrame:
    """Merge the buckets of a pool into one if that reduces the number of tile rows."""
    tile_rows_expr = f"count(*) * ceil(sum(bytes) / {_SIDE_BYTES})"
    node_columns = ["node", "bytes", "component"]
    pool_members = memberships.select("pool", *node_columns).distinct()
    bucket_costs = aggregate_by_key(
        memberships, ["pool", "bucket"], saved=tile_rows_expr
    ).drop("bucket")
    negated_pool_costs = aggregate_by_key(
        pool_members, ["pool"], saved=f"-{tile_rows_expr}"
    )
    savings = aggregate_by_key(
        bucket_costs.union(negated_pool_costs), ["pool"], saved="sum(saved)"
    )
    pools_to_merge = materialise(savings.filter("saved > 0").select("pool"))
    merged = lookup_join(pool_members, pools_to_merge, "pool", "pool", "left_semi")
    unmerged = lookup_join(
        memberships, pools_to_merge, "pool", "pool", "left_anti"
    ).select(*node_columns, "band", "bucket")
    return unmerged.union(
        merged.selectExpr(*node_columns, "0 AS band", "xxhash64(pool) AS bucket")
    )


def _build_bucket_tiles(memberships: DataFrame, signatures: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest component."""
    component_sizes = aggregate_by_key(
        memberships, ["bucket", "component"], bytes="sum(bytes)"
    )
    buckets = aggregate_by_key(
        component_sizes,
        ["bucket"],
        largest="max(struct(bytes, component)).component",
        open_sides=f"ceil((sum(bytes) - max(bytes)) / {_SIDE_BYTES})",
        joined_sides=f"ceil(max(bytes) / {_SIDE_BYTES})",
    )
    with_sides = with_columns(
        lookup_join(memberships, buckets.filter("open_sides > 0"), "bucket", "bucket"),
        side="""if(component = largest, open_sides + pmod(xxhash64(node), joined_sides),
                   pmod(xxhash64(node), open_sides))""",
        sides_to_meet="open_sides + if(component = largest, 0, joined_sides)",
    )
    with_signatures = lookup_join(with_sides, signatures, "node", "node")
    return with_signatures.selectExpr(
        "*", "explode(sequence(0, sides_to_meet - 1)) AS other"
    ).selectExpr(
        "xxhash64(bucket, least(side, other), greatest(side, other)) AS tile",
        "band",
        "node",
        "component",
        "side <= other AS on_left",
        "side >= other AS on_right",
        "signature",
    )


def _screen(tiles: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Prefilter by signature, keeping only rows that have a candidate match in their tile."""

    def prefilter_tile(tile: pa.RecordBatch) -> Columns:
        has_candidate = np.zeros(len(tile), bool)
        for row, candidates in _iter_candidate_matches(
            tile, tile["component"].to_numpy(), rule
        ):
            has_candidate[row] = has_candidate[candidates] = True
        return dict(zip(tile.column_names, tile.filter(has_candidate).columns))

    return map_groups(tiles, ["tile"], prefilter_tile, tiles.drop("signature").schema)


def _verify_candidates(tiles: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Verify candidates by exact similarity and return the edges of a spanning forest per tile."""

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        bags = Bags.of(tile["text"], rule.words_per_shingle)
        nodes = tile["node"].to_pylist()
        component_ids = tile["component"].to_numpy().copy()
        edges = {"one": [], "other": []}
        for row, candidates in _iter_candidate_matches(tile, component_ids, rule):
            for candidate in candidates:
                if component_ids[candidate] == component_ids[row]:
                    continue
                if round(bags.similarity(row, candidate), 12) >= rule.threshold:
                    component_ids[component_ids == component_ids[candidate]] = (
                        component_ids[row]
                    )
                    edges["one"].append(nodes[row])
                    edges["other"].append(nodes[candidate])
        return edges

    return map_groups(tiles, ["tile"], verify_tile, "one long, other long")


def _iter_candidate_matches(
    tile: pa.RecordBatch, component_ids: np.ndarray, rule: NearDuplicateRule
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left row with its candidate right rows from other components, most similar first.

    A pair must share a band. If it also shares an earlier band, that band's tiles handle it.
    """
    signatures = (
        flat_bytes(tile["signature"])[0].view(SLOT_DTYPE).reshape(len(tile), rule.slots)
    )
    on_left, on_right = (np.array(tile[side]) for side in ("on_left", "on_right"))
    band = tile["band"][0].as_py()
    rows = np.arange(len(tile))
    stddev = math.sqrt(rule.slots * rule.threshold * (1 - rule.threshold))
    min_agreement = rule.slots * rule.threshold - _PREFILTER_STDDEVS * stddev
    for row in rows[on_left]:
        candidates = rows[
            on_right & (component_ids != component_ids[row]) & (~on_left | (rows > row))
        ]
        slot_matches = signatures[candidates] == signatures[row]
        agreement = slot_matches.sum(axis=1, dtype=np.int16)
        selected = np.flatnonzero(agreement >= min_agreement)
        band_matches = (
            slot_matches[selected]
            .reshape(len(selected), rule.bands, rule.slots_per_band)
            .all(axis=2)
        )
        selected = selected[
            band_matches.any(axis=1) & ~band_matches[:, :band].any(axis=1)
        ]
        if len(selected):
            yield row, candidates[selected[np.argsort(-agreement[selected])]]
