"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from orbitrail.llm.embedding_dedup import MultiIndex, find_near_duplicate_vectors
from tests.llm.corpus import EMBEDDINGS, least_reachable, table, with_clashing_columns
from tests.rows import collect_sorted_rows

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(vectors):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = least_reachable(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), components[row], components[row] == row)
        for row in range(len(normalized))
    ]


def found_in(spark, vectors, **options):
    return collect_sorted_rows(
        find_near_duplicate_vectors(
            table(spark, EMBEDDINGS, enumerate(vectors.tolist())), **options
        ),
        *COLUMNS
    )


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(0)
    row_centroids, column_centroids, vectors = (
        rng.standard_normal(shape) for shape in ((7, 3), (5, 4), (50, 7))
    )
    centroids = np.array(
        [[*row, *column] for row in row_centroids for column in column_centroids]
    )
    by_distance = np.argsort(
        np.linalg.norm(vectors[:, None] - centroids, axis=2), axis=1
    )
    for nprobe in (1, 4, 35):
        assert (
            MultiIndex(row_centroids, column_centroids, nprobe).nearest_cells(vectors)
            == by_distance[:, :nprobe]
        ).all()


def test_large_duplicate_clusters_count_each_link_once(spark, either_size):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 32))
    vectors[:300] = vectors[0] + 0.05 * rng.standard_normal((300, 32))
    vectors[300:550] = vectors[300]
    vectors[550:560] = vectors[1]
    vectors[560:600] = 3 * vectors[600:640]
    vectors = rng.permutation(vectors).astype(np.float32)
    assert found_in(spark, vectors) == brute_force_dedup(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.standard_normal((1500, 64, 2))).Q
    cosines = np.where(np.arange(1500) % 3, 0.901, 0.899)[:, None]
    rotated = cosines * planes[:, :, 0] + np.sqrt(1 - cosines**2) * planes[:, :, 1]
    vectors = np.concatenate((planes[:, :, 0], rotated)).astype(np.float32)
    actual, expected = (
        [n_links for _, n_links, _, _ in rows]
        for rows in (found_in(spark, vectors), brute_force_dedup(vectors))
    )
    assert all(
        actual_links <= expected_links
        for actual_links, expected_links in zip(actual, expected)
    )
    assert sum(actual) >= 0.97 * sum(expected) > 0


def test_transitive_matches_form_one_component(spark):
    angles = np.arange(12) * 0.4
    vectors = np.stack((np.cos(angles), np.sin(angles)), axis=1).astype(np.float32)
    assert found_in(spark, vectors, target_recall=1.0) == [
        (row, 1 + (0 < row < 11), 0, row == 0) for row in range(12)
    ]


def test_invalid_rows_have_no_links(spark):
    vector = [1.0, 2.0, 3.0]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, 2.0, -math.inf],
        [1.0, 2.0],
    ]
    rows = [
        (1, vector),
        (1, vector),
        (-2, vector),
        (3, [2.0, 4.0, 6.1]),
        (None, vector),
    ]
    rows += enumerate(invalid * 2, start=10)
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(table(spark, EMBEDDINGS, rows))
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == [
        (None, 0, None, True),
        (-2, 2, -2, True),
        *[(1, 2, -2, False)] * 2,
        (3, 2, -2, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 24)),
    ]


@pytest.mark.parametrize("vectors", [[[1.0], [-1.0], [2.0]], [[1.0, 0.0]]])
def test_handles_single_dimension_and_single_row(spark, vectors):
    assert found_in(spark, np.array(vectors)) == brute_force_dedup(np.array(vectors))
