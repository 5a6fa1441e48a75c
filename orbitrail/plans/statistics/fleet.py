"""Fleet-wide statistics by period, altitude and location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitrail.functions.geometry import grid_cell
from orbitrail.functions.utc import (
    HOUR_S,
    day_number,
    period_number,
    utc_date,
    utc_datetime,
)
from orbitrail.operators.figures import (
    is_servable,
    rollup_aggregates,
    position_aggregates,
)
from orbitrail.operators.points import (
    has_position_key,
    has_valid_coordinates,
    track_points,
)
from orbitrail.operators.quantiles import exact_medians
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

BAND_KM = 50
DENSITY_CELL_DEGREES = 5
REGION_DEGREES = 30

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8% on distinct counts.
SKETCH_BITS = 14


def roll_up(archive: DataFrame) -> DataFrame:
    """Roll up statistics by hour, day and month, per satellite and for the fleet.

    Raw rows are aggregated once, per satellite and hour; all coarser grains merge those partial aggregates.
    """
    hour_start_ts = F.col("hour_no") * HOUR_S
    start_by_grain = F.create_map(
        F.lit("hour"),
        utc_datetime(hour_start_ts),
        F.lit("day"),
        utc_date(hour_start_ts).cast("timestamp_ntz"),
        F.lit("month"),
        F.trunc(utc_date(hour_start_ts), "month").cast("timestamp_ntz"),
    )
    period_columns = ["grain", "period_start"]
    scope = F.when(F.col("satid").isNull(), "fleet").otherwise("satellite")
    return (
        archive.where(is_servable())
        .groupBy("satid", period_number("timestamp", HOUR_S).alias("hour_no"))
        .agg(*position_aggregates())
        .select("*", F.explode(start_by_grain).alias(*period_columns))
        .groupBy(*period_columns, "satid")
        .agg(*rollup_aggregates())
        .groupingSets(
            [[*period_columns, "satid"], period_columns], *period_columns, "satid"
        )
        .agg(*rollup_aggregates(), F.count("*").alias("satellites"))
        .select(scope.alias("scope"), "*")
    )


def filter_in_flight(archive: DataFrame) -> DataFrame:
    """Keep rows with a satellite ID, a speed and a positive altitude, including duplicates."""
    has_required_fields = F.col("satid").isNotNull() & F.col("speed_km_s").isNotNull()
    return archive.where(has_required_fields & (F.col("sataltitude") > 0))


def summarize_altitude_bands(archive: DataFrame) -> DataFrame:
    """Compute counts, mean and exact median speed, and eclipsed fraction per 50 km altitude band."""
    band = F.try_multiply(F.floor(F.col("sataltitude") / BAND_KM), F.lit(BAND_KM))
    positions = filter_in_flight(archive).withColumn("band_km", band)
    band_stats = positions.groupBy("band_km").agg(
        F.count("*").alias("records"),
        F.count_distinct("satid").alias("satellites"),
        F.avg("speed_km_s").alias("avg_speed"),
        F.avg(F.col("eclipsed").cast("int")).alias("eclipsed_share"),
    )
    medians = exact_medians(positions, ["band_km"], "speed_km_s").withColumnRenamed(
        "median", "median_speed"
    )
    return band_stats.join(medians, "band_km").select(
        "band_km",
        "records",
        "satellites",
        "avg_speed",
        "median_speed",
        "eclipsed_share",
    )


def compute_grid_density(archive: DataFrame) -> DataFrame:
    """Compute the point count, share of all points and most frequent satellite per 5-degree grid cell."""
    point_count = F.col("points")
    cell_stats = checkpointed(
        track_points(archive)
        .groupBy(*grid_cell(DENSITY_CELL_DEGREES), "satid")
        .agg(F.count("*").alias("points"))
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.sum(point_count).alias("points"),
            F.count("*").alias("satellites"),
            F.min_by("satid", F.struct(-point_count, "satid")).alias("top_satid"),
            F.max(point_count).alias("top_points"),
        )
    )
    return cell_stats.withColumn(
        "share", point_count / cell_stats.agg(F.sum(point_count)).scalar()
    )


def estimate_speed_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate each satellite's 1st, 50th and 99th speed percentiles using mergeable sketches."""
    quantiles = {"speed_p01": 0.01, "speed_p50": 0.5, "speed_p99": 0.99}
    estimates = F.percentile_approx(
        "speed_km_s", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        archive.where(F.col("satid").isNotNull() & F.col("speed_km_s").isNotNull())
        .groupBy("satid")
        .agg(
            F.count("*").alias("records"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_overflights(archive: DataFrame) -> DataFrame:
    """Estimate distinct satellite counts per 30-degree region, for each day and its trailing seven days.

    The seven-day count comes from the union of daily HyperLogLog sketches, so no row is read twice.
    """
    region_columns = ["cell_lat", "cell_lon"]
    window_7d = (
        Window.partitionBy(*region_columns).orderBy("day_no").rangeBetween(-6, 0)
    )
    return (
        archive.where(has_position_key() & has_valid_coordinates())
        .groupBy(
            *grid_cell(REGION_DEGREES), day_number("timestamp").alias("day_no"), "satid"
        )
        .count()
        .groupBy(*region_columns, "day_no")
        .agg(
            F.sum("count").alias("records"),
            F.hll_sketch_agg("satid", SKETCH_BITS).alias("sketch"),
        )
        .select(
            *region_columns,
            F.date_from_unix_date("day_no").alias("day"),
            "records",
            F.hll_sketch_estimate("sketch").alias("satellites_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_7d)).alias(
                "satellites_7d"
            ),
        )
    )


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard statistics at every aggregation level."""
    return roll_up(read_table(spark, data_dir, "position_archive"))


def speed_by_altitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return satellite counts and speed statistics per 50 km altitude band."""
    return summarize_altitude_bands(read_table(spark, data_dir, "position_archive"))


def ground_track_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ground track density per grid cell, for a heat map."""
    return compute_grid_density(read_table(spark, data_dir, "position_archive"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed percentiles per satellite, for use as alert thresholds."""
    return estimate_speed_quantiles(read_table(spark, data_dir, "position_archive"))


def approx_satellites_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct satellites over each region, per day and trailing week."""
    return estimate_overflights(read_table(spark, data_dir, "position_archive"))
