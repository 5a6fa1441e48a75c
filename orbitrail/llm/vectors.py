"""Shared helpers for embedding operators: vector validation, sampling, and Arrow/NumPy conversion."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of vector components per side of a tile, and of pairs compared per matrix multiplication.
TILE_COMPONENTS = 1 << 22
MAX_PAIRS_PER_BLOCK = 1 << 20


class VectorTable(NamedTuple):
    """A DataFrame of ``id`` and ``vector``, with its row count and vector dimension."""

    rows: DataFrame
    count: int
    dimension: int

    def sample(self, size: int) -> pa.Table:
        """Sample approximately ``size`` rows, never more. Rows are selected by id hash, so reruns are deterministic."""
        hash_bucket = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(self.count))
        return (
            self.rows.where(hash_bucket < 2 * size)
            .orderBy(hash_bucket, "id")
            .limit(size)
            .toArrow()
        )


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimension: int | None = None
) -> VectorTable:
    """Return the valid vectors, deduplicated by id.

    Drops rows with a null id, and vectors that are null, empty or all zeros, contain a null or non-finite
    component, or do not have length ``dimension`` (by default, the most common length). If an id has several
    vectors, the lexicographically smallest is kept.
    """
    vector = F.col("vector")
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    # Spark sorts NaN above infinity, and array_contains returns null if there is no match and the array has a null.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~F.array_contains(vector, math.inf)
    )
    valid_df = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    ).where(F.col("id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0)))
    if dimension is None:
        length_counts = valid_df.groupBy(F.size(vector).alias("length")).count()
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimension = most_common.length if most_common else 1
    valid_df = valid_df.where(F.size(vector) == dimension)
    row_count, distinct_id_count = valid_df.agg(
        F.count("*"), F.count_distinct("id")
    ).first()
    if row_count > distinct_id_count:
        valid_df = valid_df.groupBy("id").agg(F.min(vector).alias("vector"))
    return VectorTable(valid_df, distinct_id_count, dimension)


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def split_into_blocks(row_indices: np.ndarray, num_candidates: int) -> list[np.ndarray]:
    """Split row indices into blocks small enough to compare with ``num_candidates`` vectors in one matrix product."""
    block_size = max(1, MAX_PAIRS_PER_BLOCK // max(1, num_candidates))
    return [
        row_indices[start : start + block_size]
        for start in range(0, len(row_indices), block_size)
    ]
