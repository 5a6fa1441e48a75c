"""Skew-tolerant cogroup of two DataFrames, salting skewed keys to keep task size bounded."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orbitrail.operators.arrays import Columns
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.session import shuffle_partitions

# Below this size, the overhead of distributing a slice outweighs the benefit.
LEAST_SLICE_ROWS = 1024


class JoinSide(NamedTuple):
    """One side of a cogroup: its rows, the column hashed to salt skewed keys, and the target rows per slice."""

    rows: DataFrame
    spread_by: Column | str
    slice_rows: int


def slice_rows(rows: DataFrame, row_count: int, max_rows: int) -> int:
    """Return a slice size of twice the average rows per shuffle partition, capped at ``max_rows`` to fit in memory."""
    return min(
        max_rows,
        max(LEAST_SLICE_ROWS, 2 * row_count // shuffle_partitions(rows.sparkSession)),
    )


def cogroup_in_tiles(
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    tile_fn: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``tile_fn(left, right)``, covering each pair of matching rows exactly once.

    Skewed keys are salted into slices on both sides, and each pair of slices is a tile that can run in any task.
    Each side is scanned twice, once for its keys only, so it should be cheap to compute. Helper columns use
    "member" for the left side and "visitor" for the right.
    """
    arrow_schema = to_arrow_schema(schema)

    def run_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        parts = (
            tile_fn(left_table, right_table)
            if left_table.num_rows and right_table.num_rows
            else ()
        )
        return pa.Table.from_batches(
            [pa.RecordBatch.from_pydict(part, arrow_schema) for part in parts],
            arrow_schema,
        )

    def count_slices(side: JoinSide, condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / side.slice_rows), F.lit(1))

    is_left = F.col("is_member")
    tagged_keys = left.rows.select(*keys, F.lit(True).alias("is_member")).union(
        right.rows.select(*keys, F.lit(False))
    )
    slice_counts = tagged_keys.groupBy(*keys).agg(
        count_slices(left, is_left).alias("member_slices"),
        count_slices(right, ~is_left).alias("visitor_slices"),
    )
    skewed_keys = broadcast_if_small(
        slice_counts.where(F.col("member_slices") * F.col("visitor_slices") > 1)
    )

    def salt(side: JoinSide, prefix: str, other_prefix: str):
        rows = side.rows.join(skewed_keys, list(keys), "left").fillna(
            1, ["member_slices", "visitor_slices"]
        )
        rows = rows.withColumn(
            f"{prefix}_slice", F.pmod(F.xxhash64(side.spread_by), f"{prefix}_slices")
        )
        rows = rows.withColumn(
            f"{other_prefix}_slice",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_prefix}_slices") - 1)),
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        names = [*side.rows.columns, "member_slice", "visitor_slice"]
        return rows.select([F.col(name).alias(name) for name in names]).groupBy(
            *keys, "member_slice", "visitor_slice"
        )

    return (
        salt(left, "member", "visitor")
        .cogroup(salt(right, "visitor", "member"))
        .applyInArrow(run_tile, schema)
    )


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """The places at which each distinct value stands, for grouping further within a task."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))
