"""Reports on the flat position feed: speeds, range checks and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import elapsed_s
from orbitrail.functions.utc import HOUR_S, epoch_seconds, period_number, utc_datetime
from orbitrail.operators.points import current_fix
from orbitrail.operators.quantiles import percent_rank, values_at_ranks
from orbitrail.operators.speed import with_batch_speed, with_speed
from orbitrail.sources.capture import read_table
from orbitrail.sources.parquet import writer_for
from orbitrail.sources.workspace import checkpointed, new_workspace

# A position is late if it arrives more than this many seconds after its event time.
LATE_AFTER_S = 600


def with_faults(feed: DataFrame) -> DataFrame:
    """Add ``faults``, the comma-separated names of the validation rules a row fails, and ``fault_count``."""
    rules = {
        "satid": F.col("satid").isNotNull(),
        "timestamp": F.col("timestamp") > 0,
        "latitude": F.col("satlatitude").between(-90, 90),
        "longitude": F.col("satlongitude").between(-180, 180),
        "altitude": F.col("sataltitude") > 0,
    }
    violations = {
        name: ~condition.eqNullSafe(True) for name, condition in rules.items()
    }
    return feed.withColumns(
        {
            "fault_count": sum(
                is_violated.cast("int") for is_violated in violations.values()
            ),
            "faults": F.concat_ws(
                ",",
                *(
                    F.when(is_violated, name)
                    for name, is_violated in violations.items()
                ),
            ),
        }
    )


def quarantine_positions(
    feed: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows unchanged to ``clean_path`` and invalid rows, with their faults, to ``quarantine_path``.

    Returns the quarantine table, read back from storage.
    """
    validated = with_faults(feed)
    writer_for(validated.where(F.col("fault_count") == 0).select(feed.columns)).parquet(
        clean_path
    )
    writer_for(validated.where(F.col("fault_count") > 0)).parquet(quarantine_path)
    return feed.sparkSession.read.schema(validated.schema).parquet(quarantine_path)


def profile_delays(feed: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay between event time and arrival, per arrival hour.

    Delays are whole seconds, so the feed is scanned once into a histogram from which all statistics are derived.
    """
    arrival_ts = epoch_seconds("arrived_at")
    delay = F.col("delay")
    fix_count = F.col("fixes")
    histogram = checkpointed(
        feed.where(F.col("timestamp") > 0)
        .groupBy(
            period_number(arrival_ts, HOUR_S).alias("hour_no"),
            (arrival_ts - F.col("timestamp")).alias("delay"),
        )
        .agg(F.count("*").alias("fixes"))
    )
    totals = histogram.groupBy("hour_no").agg(
        F.sum(fix_count).alias("fixes"),
        F.sum(F.when(delay > LATE_AFTER_S, fix_count).otherwise(0)).alias("late_fixes"),
        F.max(delay).alias("max_delay_s"),
    )
    ranks = {"median_delay_s": percent_rank(50), "p99_delay_s": percent_rank(99)}
    percentiles = values_at_ranks(
        histogram, ["hour_no"], "delay", ranks, copies="fixes"
    )
    arrival_hour = utc_datetime(F.col("hour_no") * HOUR_S).alias("arrival_hour")
    return totals.join(percentiles, "hour_no").select(
        arrival_hour, "fixes", "late_fixes", *ranks, "max_delay_s"
    )


def with_full_history_speed(feed: DataFrame) -> DataFrame:
    """Return each row's previous fix in the satellite's full history, with the elapsed time and speed between them."""
    return with_speed(feed, ["satid"], ["fix_id"]).select(
        "fix_id",
        "satid",
        "timestamp",
        F.col("previous.fix_id").alias("previous_fix_id"),
        elapsed_s(F.col("previous"), current_fix()).alias("elapsed_s"),
        "speed_km_s",
    )


def orbital_speed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of every feed row within its 30-second batch, matching the ingest logic."""
    speeds = with_batch_speed(read_table(spark, data_dir, "position_feed"), ["fix_id"])
    return speeds.select("fix_id", "satid", "timestamp", "batch_start", "speed_km_s")


def orbital_speed_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of every feed row, ignoring batch boundaries."""
    return with_full_history_speed(read_table(spark, data_dir, "position_feed"))


def position_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed against physical ranges and return the quarantined rows."""
    workspace = new_workspace(spark, "position-validation")
    feed = read_table(spark, data_dir, "position_feed")
    rejected = quarantine_positions(
        feed, f"{workspace}/clean", f"{workspace}/quarantine"
    )
    return rejected.select("fix_id", "satid", "fault_count", "faults")


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly arrival delays, to help choose watermark delays for streaming jobs."""
    return profile_delays(read_table(spark, data_dir, "position_feed"))
