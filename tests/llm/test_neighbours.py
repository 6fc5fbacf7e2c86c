"""Tests for HNSW search recall and exact ranking of the merged nearest-neighbour results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import neighbours
from smeltery.llm.hnsw import Graph
from smeltery.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.corpora import collect_sorted_rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_vector_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    vectors_df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    return vectors_df.selectExpr(
        "*", "'x' AS shard", "'x' AS score", "'x' AS dimension"
    )


@pytest.mark.parametrize("cluster_spread", [0, 20])
def test_single_graph_search_has_high_recall_with_small_beam_width(cluster_spread):
    rng = np.random.default_rng(1)
    centres = cluster_spread * rng.normal(size=(30, 24))
    points = rng.normal(size=(3100, 24)) + rng.choice(centres, 3100)
    unit_vectors = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.float32
    )
    queries = unit_vectors[:100]
    graph = Graph.build(unit_vectors[100:], links=12, candidates=64)
    assert [layer.shape for layer in graph.layers()] == [
        (3000, 24),
        (250, 12),
        (20, 12),
        (1, 12),
    ]
    results = graph.search(queries, 40)
    exact = np.argsort(-queries @ graph.vectors.T)
    assert (
        np.mean(
            [
                np.isin(expected[:5], actual[:5])
                for expected, actual in zip(exact, results)
            ]
        )
        > 0.95
    )


def test_merged_shard_and_block_results_match_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 30)
    points = np.random.default_rng(2).normal(size=(1500, 16))
    points[::3] = points[0]
    vectors_df = create_vector_df(spark, enumerate(points.tolist()))
    index_df = build_index(vectors_df, shard_size=400)
    assert index_df.selectExpr("count(*)", "sum(size(vec_ids))").first() == (4, 1500)

    results = find_nearest_neighbours(
        index_df, vectors_df.filter("vec_id % 20 = 0")
    ).collect()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert len(results) == 5 * 75
    for query_id, rank, vec_id, score in results:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -2
        assert vec_id == np.argsort(-cosines, kind="stable")[rank - 1]
        assert score == pytest.approx(cosines[vec_id], abs=1e-14)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [0.0, 1e-200]),
        (3, [-2.0, 0.0]),
    ]
    excluded_rows = [
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_vector_df(spark, valid_rows + excluded_rows)
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df, shard_size=1), vectors_df
    )
    assert collect_sorted_rows(neighbours_df, "*") == [
        *((1, 1, 2, 0.0), (1, 2, 3, -1.0)),
        *((2, 1, 1, 0.0), (2, 2, 3, 0.0)),
        *((3, 1, 2, 0.0), (3, 2, 1, -1.0)),
    ]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = create_vector_df(spark, [])
    assert find_nearest_neighbours(build_index(vectors_df), vectors_df).isEmpty()
