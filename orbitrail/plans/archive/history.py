"""Per-satellite name history and tracking coverage, derived from the archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitrail.functions.utc import DAY_S, period_number, utc_date
from orbitrail.operators.blocks import (
    labelled_spans,
    longest_gap_in_block,
    build_block_bitmaps,
)
from orbitrail.operators.points import POLL_INTERVAL_S
from orbitrail.operators.runs import Measure, RunSpec
from orbitrail.sources.capture import read_table


def trace_names(archive: DataFrame) -> DataFrame:
    """Return validity intervals for each satellite's names (SCD Type 2), ignoring case and surrounding spaces.

    Each interval ends when the next begins. If a timestamp has several names, the lexicographically
    smallest is used.
    """
    name = F.trim("satname")
    spans = labelled_spans(archive.where(name != ""), "satname", F.min(F.upper(name)))
    run_spec = RunSpec(
        order=["first_ts"],
        alike=["satname"],
        measures={"seconds_seen": Measure(F.sum, F.col("seconds"))},
    )
    return run_spec.find(spans).select(
        "satid",
        F.col("first.first_ts").alias("valid_from"),
        F.col("after.first_ts").alias("valid_to"),
        "first.satname",
        "seconds_seen",
    )


def measure_coverage(archive: DataFrame) -> DataFrame:
    """Compute the observed seconds, observed poll slots and longest gap per satellite and day.

    Includes every day from the satellite's first observation to its last.
    """
    start_s = F.col("first_ts") % DAY_S
    end_s = F.col("last_ts") % DAY_S
    prev_end_s = F.col("seen_before")
    is_new_slot = period_number(start_s, POLL_INTERVAL_S) != period_number(
        prev_end_s, POLL_INTERVAL_S
    )
    gaps = [
        F.max(start_s - prev_end_s - 1),
        F.max(longest_gap_in_block()),
        DAY_S - 1 - F.max(end_s),
    ]
    daily_coverage = (
        build_block_bitmaps(archive)
        .withColumn("day", utc_date("first_ts"))
        .withColumn(
            "seen_before",
            F.lag(end_s, 1, -1).over(
                Window.partitionBy("satid", "day").orderBy("block")
            ),
        )
        .groupBy("satid", "day")
        .agg(
            F.sum("seconds").alias("seconds_seen"),
            F.count_if(is_new_slot).alias("slots_seen"),
            F.greatest(*gaps).cast("long").alias("longest_gap_s"),
        )
    )
    next_observed_day = F.lead("day").over(Window.partitionBy("satid").orderBy("day"))
    has_data = F.col("calendar_day") == F.col("day")
    defaults = {"seconds_seen": 0, "slots_seen": 0, "longest_gap_s": DAY_S}
    return (
        daily_coverage.withColumn(
            "until", F.coalesce(F.date_sub(next_observed_day, 1), "day")
        )
        .withColumn("calendar_day", F.explode(F.sequence("day", "until")))
        .select(
            "satid",
            F.col("calendar_day").alias("day"),
            *(
                F.when(has_data, F.col(name)).otherwise(default).alias(name)
                for name, default in defaults.items()
            ),
        )
    )


def satellite_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each satellite's name history, which explains collisions in the daily statistics."""
    return trace_names(read_table(spark, data_dir, "position_archive"))


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily tracking coverage per satellite, including days with no data."""
    return measure_coverage(read_table(spark, data_dir, "position_archive"))
