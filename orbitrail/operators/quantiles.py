"""Exact order statistics for groups of any size."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.operators.joins import join_null_safe
from orbitrail.operators.slices import SLICE, slice_hot_keys

# Maps a group's size to the target rank (1-based, in ascending order).
Rank = Callable[[Column], Column]


def percent_rank(percent: int) -> Rank:
    """Return the rank function for the nearest-rank percentile ``percent``, using exact integer arithmetic."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def lower_median(values: Column) -> Column:
    """Return the lower median of an array. Intended for small groups bounded by a calendar period."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    copies: str | None = None,
) -> DataFrame:
    """Return the non-null value of ``value_col`` at each of the ``ranks``, per group.

    ``copies`` optionally names a frequency weight column. Large groups are range-partitioned into slices.
    Row counts identify the slices containing a target rank, and only their distinct values are shuffled and sorted.
    """
    offset = F.col("_below")
    size = F.col("_size")
    count = F.col("_count")
    total_count = F.sum(count).alias("_count")
    values = df.select(
        *keys, value_col, (F.col(copies) if copies else F.lit(1)).alias("_count")
    )
    sliced = slice_hot_keys(
        values.where(F.col(value_col).isNotNull()), keys, [value_col]
    )

    # There are at most two rows per slice boundary, and the number of boundaries is capped.
    by_key = Window.partitionBy(*keys)
    target_slices = (
        sliced.where(F.col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(total_count)
        .withColumns(
            {
                "_below": F.sum(count).over(by_key.orderBy(SLICE)) - count,
                "_size": F.sum(count).over(by_key),
            }
        )
        .where(
            reduce(
                operator.or_,
                (
                    rank(size).between(offset + 1, offset + count)
                    for rank in ranks.values()
                ),
            )
        )
        .drop("_count")
    )
    by_slice = Window.partitionBy(*keys, SLICE)
    aggs = (
        F.min(F.when(F.col("_rank") >= rank(size), F.col(value_col))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        join_null_safe(sliced, F.broadcast(target_slices), [*keys, SLICE], "left")
        .where(F.col(SLICE).isNull() | size.isNotNull())
        .groupBy(*keys, SLICE, offset, size, value_col)
        .agg(total_count)
        .withColumns(
            {
                "_rank": F.zeroifnull(offset)
                + F.sum(count).over(by_slice.orderBy(value_col)),
                "_size": F.coalesce(size, F.sum(count).over(by_slice)),
            }
        )
        .groupBy(*keys)
        .agg(*aggs)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of ``value_col`` per group, averaging the two middle values for an even count."""
    ranks = {"lower": percent_rank(50), "upper": lambda size: F.shiftright(size, 1) + 1}
    middle_values = values_at_ranks(df, keys, value_col, ranks)
    return middle_values.select(
        *keys, (F.col("lower") / 2 + F.col("upper") / 2).alias("median")
    )
