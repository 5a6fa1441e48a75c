"""The four summary metrics for positions that have a speed, and their rollup."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_servable() -> Column:
    """Check that both serving key columns and the speed are non-null."""
    return (
        F.col("satid").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("speed_km_s").isNotNull()
    )


def nulls_last(*names: str) -> Column:
    """Build a struct sort key that orders rows by the named columns, with nulls last."""
    pairs = ((F.col(name).isNull().alias(f"no_{name}"), F.col(name)) for name in names)
    return F.struct(*(field for pair in pairs for field in pair))


def position_aggregates() -> list[Column]:
    """Return the aggregates over positions: mean speed, altitude range and record count."""
    return [
        F.avg("speed_km_s").alias("avg_speed"),
        F.max("sataltitude").alias("max_altitude"),
        F.min("sataltitude").alias("min_altitude"),
        F.count("*").alias("total_records"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up :func:`position_aggregates` rows into metrics for all their positions."""
    record_count = F.col("total_records")
    return [
        (F.sum(F.col("avg_speed") * record_count) / F.sum(record_count)).alias(
            "avg_speed"
        ),
        F.max("max_altitude").alias("max_altitude"),
        F.min("min_altitude").alias("min_altitude"),
        F.sum(record_count).alias("total_records"),
    ]
