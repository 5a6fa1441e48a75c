"""Grid-based spatial self-join that finds nearby satellites in the same second without comparing all pairs.

Space is divided into cubes, which avoids discontinuities at the poles and the date line; a *cell* is one cube
in one second. A point is replicated to every cell within half the search distance. Two nearby points therefore
both appear in the cell of their midpoint, and only that cell emits the pair. A satellite appears at most once
per cell, so a heavily tracked satellite causes no skew. A dense cluster can, so large cells are salted to
spread their comparisons across tasks.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.functions.geometry import Vector, cartesian_km
from orbitrail.operators.projections import with_computed_once
from orbitrail.session import shuffle_partitions

CLOSE_KM = 50.0

# Target salt bucket size. A cell with more points is split into several buckets.
TEAM_SIZE = 1000

# With cubes four times as wide as the search distance, a point is assigned to two cubes on average.
_CUBE_WIDTHS = 4

# Cube indices wrap around at 1,024. Collisions only add candidates, which the distance filter removes.
_CUBE_BITS = 10

_AXES = Vector._fields


def find_close_pairs(
    points: DataFrame, within_km: float = CLOSE_KM, carry: Sequence[str] = ()
) -> DataFrame:
    """Find satellite pairs with a Euclidean distance of at most ``within_km``, one row per pair and second.

    Args:
        points: one row per ``satid`` and ``timestamp``, with its coordinates.
        carry: columns to pass through from both points, with the suffixes ``_a`` and ``_b``.

    Returns:
        ``satid_a`` < ``satid_b``, the pass-through columns, ``timestamp`` and ``distance_km``.
    """
    entries = salt_grid_cells(
        assign_grid_cells(points, within_km).select("cell", "satid", *carry, *_AXES)
    )
    pos_a, pos_b = (
        Vector(*(F.col(f"{side}.{axis}") for axis in _AXES)) for side in "ab"
    )
    second = F.shiftright("cell", len(_AXES) * _CUBE_BITS)
    midpoint_cell = _cell_key(
        second, (_cube_index((a + b) / 2, within_km) for a, b in zip(pos_a, pos_b))
    )
    # Points in the same bucket match in all of its bucket pairs, so compare them only where it is paired with itself.
    is_canonical_pair = (F.col("a.team") != F.col("b.team")) | (
        F.col("low_team") == F.col("high_team")
    )
    return (
        entries.alias("a")
        .join(entries.alias("b").hint("merge"), ["cell", "low_team", "high_team"])
        .where(
            (F.col("a.satid") < F.col("b.satid"))
            & is_canonical_pair
            & (midpoint_cell == F.col("cell"))
        )
        .select(
            *(
                F.col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in ("satid", *carry)
                for side in "ab"
            ),
            second.cast(points.schema["timestamp"].dataType).alias("timestamp"),
            pos_a.minus(pos_b).length().alias("distance_km"),
        )
        .where(F.col("distance_km") <= within_km)
    )


def assign_grid_cells(points: DataFrame, within_km: float) -> DataFrame:
    """Add Cartesian coordinates and replicate each point to every ``cell`` within half the search distance."""
    radius_km = within_km / 2 * (1 + 1e-6)
    entries = with_computed_once(points, cartesian_km()._asdict())
    for axis in _AXES:
        min_index, max_index = (
            _cube_index(F.col(axis) + offset, within_km)
            for offset in (-radius_km, radius_km)
        )
        entries = entries.withColumn(
            f"cube_{axis}", F.explode(F.sequence(min_index, max_index))
        )
    return entries.withColumn(
        "cell", _cell_key(F.col("timestamp"), (F.col(f"cube_{axis}") for axis in _AXES))
    )


def salt_grid_cells(entries: DataFrame) -> DataFrame:
    """Drop single-entry cells and salt the rest to bound the number of rows per join key.

    Each entry is hashed to a salt bucket (``team``) and replicated to every bucket pair (``low_team``,
    ``high_team``) containing that bucket, including the self-pair. Nearly all cells have one bucket, so one pair.
    """
    cell_size = F.col("crowd")
    bucket = F.col("team")
    other_bucket = F.col("other_team")
    num_buckets = F.ceil(cell_size / TEAM_SIZE)
    return (
        entries.withColumn("crowd", F.count("*").over(Window.partitionBy("cell")))
        .where(cell_size > 1)
        .withColumn("team", F.pmod(F.xxhash64("satid"), num_buckets))
        .withColumn("other_team", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(
            {
                "low_team": F.least(bucket, other_bucket),
                "high_team": F.greatest(bucket, other_bucket),
            }
        )
        .drop("crowd", "other_team")
        .repartition(
            shuffle_partitions(entries.sparkSession), "cell", "low_team", "high_team"
        )
    )


def _cube_index(coordinate: Column, within_km: float) -> Column:
    return F.floor(coordinate / (_CUBE_WIDTHS * within_km))


def _cell_key(second: Column, cube_indices: Iterable[Column]) -> Column:
    """Pack a timestamp and cube indices into one long, which sorts much faster than four columns."""
    packed = second.cast("long")
    for index in cube_indices:
        packed = F.shiftleft(packed, _CUBE_BITS) + index.bitwiseAND(2**_CUBE_BITS - 1)
    return packed
