"""Orbit regime clustering: k-means on each satellite's median altitude and speed.

Each k-means iteration is one aggregation. Spark ML's k-means is not used because its initialization,
and therefore its result, depends on the partitioning of the input.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.operators.quantiles import exact_medians
from orbitrail.plans.statistics.fleet import filter_in_flight
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

_MEDIANS = {"sataltitude": "median_altitude", "speed_km_s": "median_speed"}

# Centroids are initialized on a feature grid, which has at most 65 x 65 cells regardless of fleet size.
_GRID_STEPS = 64
_SEEDING_RUNS = 8
_SEEDING_STEPS = 15


class _GroupStats(NamedTuple):
    """Satellite count and feature means per group, in ascending order of mean altitude."""

    sizes: np.ndarray
    means: np.ndarray


def compute_orbit_medians(archive: DataFrame) -> DataFrame:
    """Compute the exact median altitude and median speed of each satellite."""
    values = filter_in_flight(archive).select(
        "satid", F.posexplode(F.array(*_MEDIANS)).alias("measure", "value")
    )
    medians = (
        F.max(F.when(F.col("measure") == index, F.col("median"))).alias(name)
        for index, name in enumerate(_MEDIANS.values())
    )
    return (
        exact_medians(values, ["satid", "measure"], "value")
        .groupBy("satid")
        .agg(*medians)
    )


def cluster_orbits(satellites: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id`` to the output of :func:`compute_orbit_medians`.

    Clusters are numbered from 0 in ascending order of mean altitude. The features are log altitude and
    speed, each scaled to unit variance. Iterates until the centroids converge.
    """
    satellites = checkpointed(satellites)
    if satellites.isEmpty():
        return satellites.withColumn("cluster_id", F.lit(0))

    features, grid = _scale_features(
        satellites, [F.log("median_altitude"), F.col("median_speed")]
    )
    centroids = _initialize_centroids(
        _collect_group_stats(satellites, grid, features), num_clusters
    )
    while True:
        cluster_id = _nearest_centroid(features, centroids)
        new_centroids = _collect_group_stats(satellites, [cluster_id], features).means
        if new_centroids.shape == centroids.shape and np.allclose(
            new_centroids, centroids, rtol=0, atol=1e-9
        ):
            return satellites.withColumn("cluster_id", cluster_id)
        centroids = new_centroids


def _scale_features(
    satellites: DataFrame, columns: Sequence[Column]
) -> tuple[list[Column], list[Column]]:
    """Return the columns scaled to unit variance, and their grid indices. A constant column becomes 0."""
    stats = satellites.agg(
        *(F.struct(F.min(col), F.max(col), F.stddev_pop(col)) for col in columns)
    ).first()
    features, grid = [], []
    for column, (min_value, max_value, stddev) in zip(columns, stats):
        features.append((column - min_value) / (stddev or 1))
        grid.append(
            F.floor((column - min_value) / (max_value - min_value or 1) * _GRID_STEPS)
        )
    return features, grid


def _collect_group_stats(
    satellites: DataFrame, keys: Sequence[Column], features: Sequence[Column]
) -> _GroupStats:
    """Collect one row per group. ``keys`` are grid indices or a cluster ID, so the result is small."""
    aggregates = [
        F.avg("median_altitude"),
        F.count("*"),
        F.array(*map(F.avg, features)),
    ]
    summaries = (
        satellites.groupBy(*keys).agg(F.struct(*aggregates).alias("summary")).collect()
    )
    _, sizes, means = zip(*sorted(row.summary for row in summaries))
    return _GroupStats(np.array(sizes), np.array(means))


def _nearest_centroid(features: Sequence[Column], centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to the row, breaking ties by lowest index."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            F.pow(feature - value, 2) for feature, value in zip(features, centroid)
        )

    distances = F.array(*map(squared_distance, centroids.tolist()))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _initialize_centroids(cells: _GroupStats, num_clusters: int) -> np.ndarray:
    """Return the best centroids from several seeded k-means++ runs on the grid cells, weighted by satellite count."""
    rng = np.random.default_rng(0)
    sizes, means = cells

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    def cost(centroids: np.ndarray) -> np.ndarray:
        return sizes * squared_distances(centroids).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(means, 1, p=sizes / sizes.sum())
        while len(centroids) < num_clusters and cost(centroids).any():
            centroids = np.vstack(
                (
                    centroids,
                    rng.choice(means, p=cost(centroids) / cost(centroids).sum()),
                )
            )
        for _ in range(_SEEDING_STEPS):
            assignments = squared_distances(centroids).argmin(axis=1)
            cluster_weights = (
                sizes * (assignments == cluster_id)
                for cluster_id in np.unique(assignments)
            )
            centroids = np.array(
                [
                    np.average(means, axis=0, weights=weights)
                    for weights in cluster_weights
                ]
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(_SEEDING_RUNS)),
        key=lambda centroids: round(cost(centroids).sum(), 6),
    )


def orbit_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet into at most four orbit regimes by altitude and speed."""
    return cluster_orbits(
        compute_orbit_medians(read_table(spark, data_dir, "position_archive"))
    )
