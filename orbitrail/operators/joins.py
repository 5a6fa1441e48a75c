"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrail.operators.projections import with_computed_once
from orbitrail.sources.workspace import checkpointed

# Lookup tables here have at most a dozen numeric values per row, so this limit is a few tens of MB.
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it is small enough.

    A broadcast join avoids shuffling the large side, including its hot keys. A larger table uses a
    shuffle join, where adaptive query execution (AQE) splits the skewed partitions.
    """
    table = checkpointed(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def for_skewed_join(aggregate: DataFrame, *keys: str) -> DataFrame:
    """Prepare an aggregate of any size so that AQE can split skewed partitions on the other side of a join.

    AQE only does so when both sides of a sort-merge join come directly from a shuffle. Passing the join keys
    through a generator hides from the optimizer that the aggregate is already partitioned by them.
    """
    return with_computed_once(aggregate, {key: F.col(key) for key in keys}).hint(
        "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named key columns, using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
