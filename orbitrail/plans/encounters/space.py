"""Detection of close approaches and formation flying between satellites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.utc import utc_date
from orbitrail.operators.components import connected_components
from orbitrail.operators.points import track_points
from orbitrail.operators.proximity import CLOSE_KM, find_close_pairs
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed


def find_close_approaches(archive: DataFrame, within_km: float = CLOSE_KM) -> DataFrame:
    """Compute the seconds spent in proximity and the minimum distance per satellite pair and day."""
    return (
        find_close_pairs(track_points(archive), within_km)
        .groupBy("satid_a", "satid_b", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("close_seconds"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.min("distance_km").alias("min_distance_km"),
        )
    )


def find_formations(
    archive: DataFrame, within_km: float = CLOSE_KM, min_seconds: int = 10
) -> DataFrame:
    """Find groups of satellites flying in formation, each identified by its minimum ``satid``.

    Two satellites share an edge if they were in proximity for at least ``min_seconds`` in total.
    Each group is a connected component of the resulting graph.
    """
    pair_counts = (
        find_close_pairs(track_points(archive), within_km)
        .groupBy("satid_a", "satid_b")
        .count()
    )
    edges = checkpointed(pair_counts.where(F.col("count") >= min_seconds).drop("count"))
    members = connected_components(edges, "satid_a", "satid_b").toDF(
        "satid", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(F.explode(F.array("satid_a", "satid_b")).alias("satid"))
    degrees = endpoints.groupBy("satid").agg(F.count("*").alias("neighbours"))
    return (
        members.join(group_sizes, "group_id")
        .join(degrees, "satid")
        .select("satid", "group_id", "group_size", "neighbours")
    )


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of satellites that were within 50 km of each other in the same second."""
    return find_close_approaches(read_table(spark, data_dir, "position_archive"))


def formation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of satellites connected by proximity, directly or transitively."""
    return find_formations(read_table(spark, data_dir, "position_archive"))
