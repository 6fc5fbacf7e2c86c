"""Approximate nearest neighbour search by cosine similarity over a sharded HNSW index.

Input tables have an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
A row is dropped if its id or vector is null, or if its vector is empty, zero or has a null or
non-finite component. Rows are deduplicated. Only vectors of the same dimension are compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number

from smeltery.llm.arrays import changes, list_array, lengths_to_offsets, expand_segments
from smeltery.llm.hnsw import NO_NODE, Graph
from smeltery.llm.tasks import Columns, map_groups
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.runtime.scratch import materialise

_INDEX_SCHEMA = """dimension int, shard long, layer_sizes array<int>, neighbours array<int>,
    first_rows array<long>, vec_ids array<long>, vectors array<double>"""
_RESULT_COLUMNS = ("query_id", "vec_id", "score")

# Approximate limit on the total number of vector components in a shard or query block.
_MAX_COMPONENTS = 2**22
_QUERIES_PER_BLOCK = 2**13
_QUERIES_PER_BATCH = 256


def build_index(
    vectors: DataFrame, shard_size: int = 2**13, links: int = 16, candidates: int = 96
) -> DataFrame:
    """Build an HNSW index with one row of flat arrays per shard, which can be stored as is.

    Rows are hash-partitioned into shards, so duplicates and clusters cause no skew. Within a shard,
    vectors with the same direction share a node; its rows start at ``first_rows``, sorted by id.
    """
    if links < 2:
        raise ValueError("a node needs at least two links")

    def build_shard(shard: pa.RecordBatch) -> Columns:
        ids = shard["vec_id"].to_numpy()
        embeddings = _to_scaled_matrix(shard["embedding"])
        unit_vectors = _to_unit_vectors(embeddings)
        _, first_idx, direction_ids = np.unique(
            unit_vectors, axis=0, return_index=True, return_inverse=True
        )
        order = np.lexsort((ids, first_idx[direction_ids]))
        first_rows = np.flatnonzero(changes(direction_ids[order]))
        graph = Graph.build(unit_vectors[order[first_rows]], links, candidates)
        arrays = {
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
            "first_rows": first_rows,
            "vec_ids": ids[order],
            "vectors": embeddings[order].ravel(),
        }
        return {"dimension": shard["dimension"][:1], "shard": shard["shard"][:1]} | {
            name: list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }

    valid_vectors = _filter_valid_vectors(vectors)
    shard_counts = _count_partitions_per_dimension(valid_vectors, shard_size, "shards")
    sharded = with_columns(
        valid_vectors.join(shard_counts, "dimension"), shard="pmod(lot, shards)"
    )
    return materialise(
        map_groups(sharded, ["dimension", "shard"], build_shard, _INDEX_SCHEMA, ["lot"])
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 128,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    The score is the double-precision cosine similarity of the original vectors, and ties go to the
    smaller id. An id with several vectors is returned once, with its best score. Each pair of query
    block and shard is a separate task; a larger ``beam_width`` improves recall at proportional cost.
    """

    def search_shard(group: pa.RecordBatch) -> Columns:
        """Search one shard, whose row sorts first (null id). Hashing may leave a shard or block empty."""
        if group["vec_id"].null_count == 0 or len(group) == 1:
            return dict.fromkeys(_RESULT_COLUMNS, [])
        shard, results = _Shard(group[:1]), []
        for start in range(1, len(group), _QUERIES_PER_BATCH):
            query_batch = group.slice(start, _QUERIES_PER_BATCH)
            ids = query_batch["vec_id"].to_numpy()
            vectors = _to_scaled_matrix(query_batch["embedding"])
            results.append(shard.nearest(ids, vectors, k, beam_width, skip_own_id))
        return dict(zip(_RESULT_COLUMNS, map(np.concatenate, zip(*results))))

    valid_queries = _filter_valid_vectors(queries)
    block_counts = _count_partitions_per_dimension(
        valid_queries, _QUERIES_PER_BLOCK, "blocks"
    )
    shards = index.select("dimension", "shard").groupBy("dimension")
    last_shard = broadcast(shards.agg(F.max("shard").alias("last_shard")))
    replicated_index = with_columns(
        index.join(block_counts, "dimension"), block="explode(sequence(0, blocks - 1))"
    )
    replicated_queries = with_columns(
        valid_queries.join(block_counts, "dimension").join(last_shard, "dimension"),
        block="pmod(lot, blocks)",
        shard="explode(sequence(0, last_shard))",
    )
    shard_results = map_groups(
        union_all([replicated_index, replicated_queries]),
        ["dimension", "shard", "block"],
        search_shard,
        "query_id long, vec_id long, score double",
        order=["vec_id"],
    )
    best_scores = aggregate_by_key(
        shard_results.repartition("query_id"),
        ["query_id", "vec_id"],
        score="max(score)",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _Shard:
    def __init__(self, index_row: pa.RecordBatch):
        def read_array(name: str) -> np.ndarray:
            return index_row[name].flatten().to_numpy()

        self._ids = read_array("vec_ids")
        self._first_rows = read_array("first_rows")
        self._row_counts = np.diff(self._first_rows, append=len(self._ids))
        self._vectors = read_array("vectors").reshape(
            len(self._ids), index_row["dimension"][0].as_py()
        )
        unit_vectors = _to_unit_vectors(self._vectors[self._first_rows])
        self._graph = Graph(
            unit_vectors, read_array("layer_sizes"), read_array("neighbours")
        )

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        beam_width: int,
        skip_own_id: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the graph in single precision, then rerank the top nodes' rows in double precision."""
        num_candidates = 4 * k
        nodes = self._graph.search(
            _to_unit_vectors(queries), max(beam_width, num_candidates)
        )[:, :num_candidates]
        query_idx = np.nonzero(nodes != NO_NODE)[0]
        node_idx = nodes[nodes != NO_NODE]
        hit_idx, row_offsets = expand_segments(
            np.minimum(self._row_counts[node_idx], k + 1)
        )
        query_idx = query_idx[hit_idx]
        row_idx = self._first_rows[node_idx[hit_idx]] + row_offsets
        if skip_own_id:
            is_other_id = self._ids[row_idx] != query_ids[query_idx]
            query_idx = query_idx[is_other_id]
            row_idx = row_idx[is_other_id]
        query_vectors = queries[query_idx]
        candidate_vectors = self._vectors[row_idx]
        scores = (query_vectors * candidate_vectors).sum(axis=1) / (
            _norms(query_vectors) * _norms(candidate_vectors)
        )
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order))
            - lengths_to_offsets(np.bincount(query_idx))[query_idx]
            < k
        ]
        return query_ids[query_idx[top_k]], self._ids[row_idx[top_k]], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .filter("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
        .distinct()
        .selectExpr(
            "*", "size(embedding) AS dimension", "xxhash64(vec_id, embedding) AS lot"
        )
    )


def _count_partitions_per_dimension(
    vectors: DataFrame, rows_per_partition: int, name: str
) -> DataFrame:
    """Return partition counts. Safe to broadcast, as the largest dimension bounds the row count."""
    count_expr = f"ceil(count(*) * greatest(1 / {rows_per_partition}, dimension / {_MAX_COMPONENTS}))"
    return broadcast(aggregate_by_key(vectors, ["dimension"], **{name: count_expr}))


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosines and avoiding overflow when squaring."""
    vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)
