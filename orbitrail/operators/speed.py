"""Orbital speed of raw incoming positions, without validation or deduplication."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitrail.functions.geometry import orbital_speed
from orbitrail.functions.utc import batch_start
from orbitrail.operators.points import current_fix
from orbitrail.operators.slices import (
    KeySizes,
    slice_hot_keys,
    estimate_key_sizes,
    with_previous_row,
)

_BATCH_KEYS = ["batch_start", "satid"]


@cache
def speed_since_previous() -> Column:
    """Return the orbital speed between the fix in column ``previous`` and the current row's fix."""
    return orbital_speed(F.col("previous"), current_fix())


def with_speed(
    positions: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    key_sizes: KeySizes | None = None,
) -> DataFrame:
    """Add ``previous``, the key's previous row by timestamp, and ``speed_km_s`` since that row.

    Null timestamps sort first, and ``tie_breakers`` order rows with the same timestamp.
    """
    order = ["timestamp", *tie_breakers]
    sliced = slice_hot_keys(positions, keys, order, key_sizes)
    lagged = with_previous_row(
        sliced, keys, order, fields=["satlatitude", "satlongitude"]
    )
    return lagged.withColumn("speed_km_s", speed_since_previous())


def estimate_batch_sizes(positions: DataFrame) -> KeySizes:
    """Return the total position count and an upper bound on positions per satellite and 30-second batch."""
    return estimate_key_sizes(
        positions.withColumn("batch_start", batch_start()), _BATCH_KEYS
    )


def with_batch_speed(
    positions: DataFrame, tie_breakers: Sequence[str], key_sizes: KeySizes | None = None
) -> DataFrame:
    """Add ``batch_start`` and ``speed_km_s``, using only rows from the same 30-second batch.

    A satellite's first row in each batch has a null speed. Batches are assigned by ``arrived_at`` rather
    than processing time, so processing a backlog gives the same speeds as a live run.
    Pass ``key_sizes`` from :func:`estimate_batch_sizes`, if available, to avoid recounting the positions.
    """
    batched = positions.withColumn("batch_start", batch_start())
    return with_speed(batched, _BATCH_KEYS, tie_breakers, key_sizes).drop("previous")
