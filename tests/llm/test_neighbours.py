"""Tests for LSH forest nearest-neighbour search against a brute-force search."""

import math
from collections import Counter

import numpy as np
import pytest

from orbitrail.llm import neighbours
from orbitrail.llm.neighbours import HASH_BITS, LSHForest, find_nearest_neighbours
from orbitrail.llm.vectors import select_valid_vectors
from tests.llm.corpus import EMBEDDINGS, table, with_clashing_columns
from tests.rows import collect_sorted_rows

COLUMNS = ("query_id", "rank", "vec_id", "distance")


def brute_force_neighbours(vectors, query_id, k):
    distances = np.linalg.norm(
        vectors.astype(float) - vectors[query_id].astype(float), axis=1
    )
    return [
        vec_id
        for vec_id in np.argsort(distances, kind="stable").tolist()
        if vec_id != query_id
    ][:k], distances


def uniform(random):
    return random.standard_normal((2000, 24))


def clumps_far_from_the_origin(random):
    centroids = 100 + 5 * random.standard_normal((30, 24))
    return centroids[random.integers(30, size=2000)] + random.standard_normal(
        (2000, 24)
    ) * random.random((2000, 1))


@pytest.mark.parametrize("shape", [uniform, clumps_far_from_the_origin])
def test_recall_generalizes_beyond_calibration_queries_and_distances_are_exact(
    spark, as_if_large, shape
):
    vectors = shape(np.random.default_rng(0)).astype(np.float32)
    df = table(spark, EMBEDDINGS, enumerate(vectors.tolist()))
    results = collect_sorted_rows(
        find_nearest_neighbours(df, df.where("vec_id % 5 = 0"), recall_queries=100),
        *COLUMNS
    )
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 2000, 5) for rank in range(1, 11)
    ]
    hits = 0
    for start in range(0, len(results), 10):
        (query_id, *_), _, ids, distances = zip(*results[start : start + 10])
        expected_ids, exact_distances = brute_force_neighbours(vectors, query_id, 10)
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx(exact_distances[list(ids)], rel=1e-14)
        )
        assert query_id not in ids
        hits += len(set(ids) & set(expected_ids))
    assert hits >= 0.92 * len(results)


@pytest.mark.parametrize("shape", [uniform, clumps_far_from_the_origin])
def test_shard_search_matches_segment_search(spark, monkeypatch, shape):
    # Rounding creates many distance ties, and a small tile size forces the queries to be split too.
    df = table(
        spark, EMBEDDINGS, enumerate(shape(np.random.default_rng(3)).round().tolist())
    )
    monkeypatch.setattr(neighbours, "TILE_COMPONENTS", 24 * 300)

    def search_without(disabled_method, wide_nodes):
        with monkeypatch.context() as patch:
            patch.delattr(LSHForest, disabled_method)
            patch.setattr(neighbours, "WIDE_NODES", wide_nodes)
            return collect_sorted_rows(
                find_nearest_neighbours(df, df.where("vec_id % 5 = 0")), *COLUMNS
            )

    shard_results = search_without("_search_segments", wide_nodes=math.inf)
    assert len(shard_results) == 4000
    assert shard_results == search_without("_search_shards", wide_nodes=0)


def test_descend_counts_rows_sharing_each_hash_prefix(spark, as_if_large):
    vectors = np.random.default_rng(1).standard_normal((300, 8)).tolist()
    valid_vectors = select_valid_vectors(
        table(spark, EMBEDDINGS, enumerate(vectors)), "vec_id", "embedding"
    )
    forest = LSHForest(valid_vectors, trees=3, sample_size=100, k=5)
    hashed_df = forest.hashed(valid_vectors.rows)
    hashes_by_id = dict(collect_sorted_rows(hashed_df, "id", "hashes"))
    pairs = (
        pair
        for hashes in hashes_by_id.values()
        for pair in zip(hashes_by_id[7], hashes)
    )
    depth_counts = Counter(
        HASH_BITS - (query_hash ^ row_hash).bit_length()
        for query_hash, row_hash in pairs
    )
    levels_df = forest.descend(valid_vectors._replace(rows=hashed_df.where("id = 7")))
    expected = [
        (depth, sum(count for d, count in depth_counts.items() if d > depth))
        for depth in sorted(depth_counts)
    ]
    assert collect_sorted_rows(levels_df, "depth", "deeper") == expected


def test_ties_between_duplicates_are_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(2).standard_normal((600, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = table(spark, EMBEDDINGS, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(df, df.where("vec_id IN (3, 300)"), k=3)
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        *[(3, 1, 0), (3, 2, 6), (3, 3, 9)],
        *[(300, 1, 0), (300, 2, 3), (300, 3, 6)],
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (2, [4.0, 5.0]),
        (2, [4.0, 5.0]),
        (-3, [-2.0, -3.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_clashing_columns(
        table(spark, EMBEDDINGS, [*rows, *enumerate(invalid_vectors, start=10)])
    )
    assert collect_sorted_rows(find_nearest_neighbours(df, df), *COLUMNS) == [
        *[(-3, 1, 1, 5.0), (-3, 2, 2, 10.0)],
        *[(1, 1, -3, 5.0), (1, 2, 2, 5.0)],
        *[(2, 1, 1, 5.0), (2, 2, -3, 10.0)],
    ]


def test_supports_external_queries_and_excludes_self_matches(spark):
    df = table(spark, EMBEDDINGS, [(1, [3.0, 0.0])])
    queries_df = table(spark, EMBEDDINGS, [(1, [3.0, 0.0]), (2, [0.0, 4.0])])
    assert collect_sorted_rows(find_nearest_neighbours(df, queries_df), *COLUMNS) == [
        (2, 1, 1, 5.0)
    ]
