"""Test sharded HNSW search against brute force for recall and exact cosine scores."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, read_table_rows
from vitrine.llm import hnsw, jobs, neighbours
from vitrine.llm.neighbours import (
    IndexParams,
    build_index,
    exact_neighbours,
    nearest_neighbours,
)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(vectors: np.ndarray, query_stride: int) -> tuple[set, np.ndarray]:
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(similarities, -2)
    top_k = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5]
    return {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), query_stride)
        for vec_id in top_k[query_id]
    }, similarities


def test_job_finds_nearest_neighbours_with_exact_scores(spark, small_tables):
    vectors = np.array(
        [row[1] for row in sorted(read_table_rows(small_tables, "embeddings"))]
    )
    expected, similarities = brute_force(vectors, 50)
    actual = collect_sorted_rows(jobs.nearest_embeddings(spark, small_tables))
    assert [row[:2] for row in actual] == list(product(range(0, 500, 50), range(1, 6)))
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    assert all(
        score == pytest.approx(similarities[query_id, vec_id], abs=1e-14)
        for query_id, _, vec_id, score in actual
    )
    assert len({(row[0], row[2]) for row in actual} & expected) >= 0.98 * len(expected)


@pytest.mark.parametrize("clusters", [0, 40])
def test_hnsw_graph_has_multiple_levels_and_high_recall(clusters):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(clusters + 1, 48)) * (4 if clusters else 0)
    vectors = l2_normalize(rng.choice(centroids, 3200) + rng.normal(size=(3200, 48)))
    graph, beam, measured_recall = hnsw.build(
        vectors[:3000], m=16, beam=64, recall=0.97
    )
    assert graph.levels.max() >= 2 and graph.neighbours.ndim == 1
    exact_ids = np.argsort(-vectors[3000:] @ vectors[:3000].T, axis=1)[:, :5]
    approx_ids = hnsw.search(graph, vectors[3000:], beam)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_ids, approx_ids)
            ]
        )
        >= 0.95
    )
    assert measured_recall >= 0.97 and (beam == 32) == bool(clusters)


def test_saved_index_with_many_duplicates_serves_batched_queries(
    spark, tmp_path, monkeypatch
):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    params = IndexParams(shard_rows=500, min_shards=1)
    build_index(embeddings_df, params).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    assert index_df.count() == 3
    assert sorted(vec_id for row in index_df.collect() for vec_id in row.ids) == list(
        range(1500)
    )

    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 64)
    approx_df = nearest_neighbours(index_df, queries_df)
    exact_df = exact_neighbours(index_df, queries_df)
    assert (
        set(collect_sorted_rows(exact_df, "query_id", "vec_id"))
        == brute_force(vectors, 10)[0]
    )
    assert neighbours.recall(approx_df, exact_df) >= 0.98
    assert [
        row[2] for row in collect_sorted_rows(approx_df.filter("query_id = 30"))
    ] == [0, 3, 6, 9, 12]


def test_shard_size_scales_with_index_up_to_max_partition_bytes():
    counts = [
        neighbours.compute_partition_count(n_rows, 512 * n_rows, 4096)
        for n_rows in (0, 2**14, 2**20, 2**22)
    ]
    assert counts == [1, 4, 64, 128]
    for n_rows, row_bytes in ((2**34, 512), (2**12, 2**20)):
        n_shards = neighbours.compute_partition_count(n_rows, n_rows * row_bytes, 4096)
        assert n_rows * row_bytes == n_shards * neighbours.MAX_PARTITION_BYTES


def test_scaled_shards_and_query_blocks_return_results_for_all_queries(
    spark, monkeypatch
):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    monkeypatch.setattr(neighbours, "_FEW_PARTS", 1)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 40)
    index_df = build_index(embeddings_df, IndexParams(shard_rows=24))
    assert index_df.count() == 5
    actual = set(
        collect_sorted_rows(
            nearest_neighbours(index_df, embeddings_df), "query_id", "vec_id"
        )
    )
    assert (
        len(actual) == 3000 and len(actual & brute_force(vectors, 1)[0]) >= 0.98 * 3000
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [0.0, 1e-200]),
        (12, [0.0, -1e200]),
    ]
    valid_vector_rows += [(13, [-3.0, 4.0]), (14, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    )
    actual = collect_sorted_rows(
        nearest_neighbours(build_index(embeddings_df), embeddings_df)
    )
    assert actual[:3] == [(10, 1, 11, 0.0), (10, 2, 12, 0.0), (10, 3, 13, -0.6)]
    assert [row[0] for row in actual] == sorted([10, 11, 12, 13] * 3)

    empty_df = make_embeddings_df(spark, [])
    assert (
        collect_sorted_rows(nearest_neighbours(build_index(empty_df), embeddings_df))
        == []
    )
    assert (
        collect_sorted_rows(nearest_neighbours(build_index(embeddings_df), empty_df))
        == []
    )
