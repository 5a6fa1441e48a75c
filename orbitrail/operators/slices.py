"""Ordered window operations for skewed keys that are too large for a single task.

A window partitioned by key sorts all rows of a key in one task. This module range-partitions each key
into *slices*, contiguous ranges of the sort order numbered by the ``SLICE`` column. Windows run per
slice, and only per-slice aggregates are propagated to subsequent slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orbitrail.functions.utc import day_number
from orbitrail.operators.joins import join_null_safe
from orbitrail.operators.projections import with_computed_once
from orbitrail.session import shuffle_partitions
from orbitrail.sources.workspace import checkpointed

SLICE = "_slice"

# Up to this row count, sorting in a single task is faster than computing slice boundaries.
UNSLICED_ROWS = 100_000

BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 100_000

# A key with fewer sampled boundaries fills well under half a shuffle partition and is not sliced.
MIN_CUTS = 6


def slice_by_day(rows: DataFrame, seconds: str = "timestamp") -> DataFrame:
    """Slice by UTC day. With one row per key and second, a slice has at most 86,400 rows."""
    return rows.withColumn(SLICE, day_number(seconds))


class KeySizes(NamedTuple):
    """Total row count and an upper bound on the row count of any single key."""

    total: int
    at_most: int


def estimate_key_sizes(rows: DataFrame, keys: Sequence[str]) -> KeySizes:
    """Compute the total row count and an upper bound on rows per key in a single pass.

    The bound is the size of the largest hash bucket. The number of buckets equals the target boundary
    count, regardless of key cardinality.
    """
    buckets = rows.groupBy(
        F.pmod(F.xxhash64(*keys), _target_boundary_count(rows))
    ).count()
    counts = [count for _, count in buckets.collect()]
    return KeySizes(sum(counts), max(counts, default=0))


def slice_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    key_sizes: KeySizes | None = None,
) -> DataFrame:
    """Slice hot keys at sampled boundaries, for data where time-based slices would be unbounded in size.

    Each key gets boundaries in proportion to its distinct ``order`` values and following their
    distribution, so a slice is a fraction of an average shuffle partition. ``SLICE`` is null for unsliced
    keys. Sampling only determines the boundaries: no rows are dropped and results are unaffected.

    The input is scanned eagerly to count rows and sample boundaries, so cache it if it is expensive to
    compute. If ``key_sizes`` from :func:`estimate_key_sizes` is provided, the count is skipped and
    sampling runs only if a key may be hot.
    """
    unsliced = rows.withColumn(SLICE, F.lit(None).cast("int"))
    total = key_sizes.total if key_sizes else rows.count()
    if total <= UNSLICED_ROWS:
        return unsliced
    if (
        key_sizes
        and key_sizes.at_most / total * _target_boundary_count(rows) < MIN_CUTS
    ):
        return unsliced
    bounds = checkpointed(_sample_boundaries(rows, keys, order, total))
    max_bounds_per_key = bounds.agg(F.max(F.size("_cuts"))).first()[0]
    if not max_bounds_per_key:
        return unsliced

    sliced = (
        join_null_safe(rows, F.broadcast(bounds), keys, "left")
        if keys
        else rows.withColumn("_cuts", bounds.scalar())
    )

    # Binary search for the number of boundaries at or before each row, one step per projection.
    sliced = sliced.withColumn(SLICE, F.when(F.col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_bounds_per_key.bit_length())):
        candidate = F.col(SLICE) + (1 << bit)
        reaches_boundary = F.get("_cuts", candidate - 1) <= F.struct(*order)
        sliced = sliced.withColumn(
            SLICE, F.when(reaches_boundary, candidate).otherwise(F.col(SLICE))
        )
    return with_computed_once(sliced.drop("_cuts"), {SLICE: F.col(SLICE)})


def _target_boundary_count(rows: DataFrame) -> int:
    return min(
        BOUNDARIES_PER_PARTITION * shuffle_partitions(rows.sparkSession),
        MAX_BOUNDARIES // 2,
    )


def _sample_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], total: int
) -> DataFrame:
    """Sample a sorted ``_cuts`` array of ``order`` values per hot key, up to ``MAX_BOUNDARIES`` across all keys."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*keys, *order), 1) / 2.0**63
    return (
        rows.select(*keys, *order)
        .where(hash_fraction < _target_boundary_count(rows) / total)
        .distinct()
        .orderBy(hash_fraction)
        .limit(MAX_BOUNDARIES)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .where(F.size("_cuts") >= MIN_CUTS)
    )


def with_preceding_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
    agg_func: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Add column ``name`` with ``value`` aggregated over the key's preceding rows, or null if there are none.

    ``agg_func`` must be ``max``, ``min`` or ``sum``.
    """

    def agg_preceding(window: WindowSpec) -> Column:
        return agg_func(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return _scan_across_slices(
        sliced.withColumn(name, value), keys, order, name, agg_func(name), agg_preceding
    )


def with_previous_row(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` columns and ``fields`` of the key's previous row.

    This is a skew-safe ``lag``. ``order`` must be unique within each key; nulls sort first.
    """
    rows = sliced.withColumn("previous", F.struct(*order, *fields))
    return _scan_across_slices(
        rows, keys, order, "previous", F.max("previous"), F.lag("previous").over
    )


def with_row_number(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each key. This is a skew-safe ``row_number``."""
    return with_preceding_aggregate(
        sliced, keys, order, name, F.lit(1), F.sum
    ).withColumn(name, F.zeroifnull(name) + 1)


def _scan_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    slice_agg: Column,
    window_func: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Replace column ``name`` with ``window_func`` evaluated across all slices of each key.

    Each slice is aggregated with ``slice_agg`` and prefixed with a seed row that summarizes all preceding
    slices. Data rows are shuffled once, and the optimizer prunes the seeds when the input is unsliced.
    """
    seeds = (
        sliced.where(F.col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(slice_agg.alias(name))
        .withColumns(
            {
                name: window_func(Window.partitionBy(*keys).orderBy(SLICE)),
                "_is_row": F.lit(False),
            }
        )
    )
    return (
        sliced.withColumn("_is_row", F.lit(True))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumn(
            name,
            window_func(Window.partitionBy(*keys, SLICE).orderBy("_is_row", *order)),
        )
        .where("_is_row")
        .drop("_is_row", SLICE)
    )
