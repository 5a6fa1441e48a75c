"""Helpers for running NumPy inside Spark tasks, for the few steps that iterate until convergence."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orbitrail.functions.utc import day_number

Columns = dict[str, np.ndarray]

# Takes the columns of several complete groups and a mask marking the first row of each group.
GroupTransform = Callable[[Columns, np.ndarray], Columns]


def map_columns(
    df: DataFrame,
    func: Callable[[Iterator[Columns]], Iterator[Columns]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``func`` in batches of non-null NumPy columns."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numpy_batches = (
            {name: batch[name].to_numpy() for name in batch.schema.names}
            for batch in batches
        )
        for columns in func(numpy_batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupTransform,
    schema: StructType,
    order: str = "timestamp",
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, with each group sorted by ``order``.

    Unlike ``applyInPandas``, this has no per-group overhead. A task holds one batch and one group in
    memory, so group size must be bounded.
    """

    def mark_group_starts(columns: Columns) -> np.ndarray:
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        return np.concatenate(([True], key_changed))

    def apply_to_groups(batches: Iterator[Columns]) -> Iterator[Columns]:
        pending = None
        for columns in batches:
            if pending:
                columns = {
                    name: np.concatenate((pending[name], values))
                    for name, values in columns.items()
                }
            is_start = mark_group_starts(columns)
            last_start = np.flatnonzero(is_start)[-1]
            pending = {name: values[last_start:] for name, values in columns.items()}
            if last_start:
                yield func(
                    {name: values[:last_start] for name, values in columns.items()},
                    is_start[:last_start],
                )
        if pending:
            yield func(pending, mark_group_starts(pending))

    return map_columns(
        df.repartition(*keys).sortWithinPartitions(*keys, order),
        apply_to_groups,
        schema,
    )


def map_satellite_days(
    points: DataFrame, func: GroupTransform, schema: StructType
) -> DataFrame:
    """Apply :func:`map_groups` by ``satid`` and ``day_no``. Rows must be unique per satellite and second."""
    return map_groups(
        points.withColumn("day_no", day_number("timestamp")),
        ["satid", "day_no"],
        func,
        schema,
    )
