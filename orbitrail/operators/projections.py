"""Projection of expensive columns that are used in downstream filters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression once per row regardless of downstream use.

    Predicate pushdown through a projection inlines the column's expression into the filter, once per
    reference. Filters on a generator's output are not pushed down, so the values are passed through one.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    exploded = rows.withColumn("_once", F.explode_outer(F.array(values)))
    return exploded.withColumns({name: F.col("_once")[name] for name in columns}).drop(
        "_once"
    )
