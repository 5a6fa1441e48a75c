"""Unsupervised anomaly scoring and ranking of satellite days.

Daily features are first normalised against each satellite's own baseline, so that a high or eccentric orbit
is not itself an anomaly. The covariance of these deviations is then estimated across the fleet, and each day
is scored by its Mahalanobis distance.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitrail.functions.geometry import orbit_radius
from orbitrail.functions.utc import utc_date
from orbitrail.models.motion import EARTH_MU, EARTH_ROTATION_RAD_S
from orbitrail.models.training import COEFFICIENT_DIGITS
from orbitrail.operators.points import track_points
from orbitrail.operators.slices import slice_hot_keys, with_row_number
from orbitrail.plans.statistics.trends import satellite_day_window
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

# Daily features, each mapped to the minimum scale assumed for any satellite.
FEATURE_SCALES = {
    "speed_level": 0.01,
    "speed_surge": 0.05,
    "speed_stall": 0.05,
    "altitude_step": 0.3,
    "altitude_range": 1.0,
}

# Ridge term that keeps the second-moment matrix invertible when a feature has zero variance.
_RIDGE = 0.01


def extract_daily_features(archive: DataFrame) -> DataFrame:
    """Compute the ``FEATURE_SCALES`` features per satellite day; null where speed or a previous day is missing.

    Speed is divided by that of a circular polar orbit at the same position, which removes the effects of
    altitude and latitude. Surge and stall are the distances of its maximum and minimum from its median.
    """
    radius = orbit_radius()
    altitude = F.col("sataltitude")
    rotation_speed = EARTH_ROTATION_RAD_S * radius * F.cos(F.radians("satlatitude"))
    speed_ratio = F.col("speed_km_s") / F.sqrt(
        EARTH_MU / radius + F.pow(rotation_speed, 2)
    )
    gap_days = F.datediff("day", F.lag("day").over(satellite_day_window()))
    return (
        track_points(archive, speed_km_s=F.min("speed_km_s"))
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("points"),
            F.median(speed_ratio).alias("speed_level"),
            (F.max(speed_ratio) - F.median(speed_ratio)).alias("speed_surge"),
            (F.median(speed_ratio) - F.min(speed_ratio)).alias("speed_stall"),
            F.median(altitude).alias("level_km"),
            (F.max(altitude) - F.min(altitude)).alias("altitude_range"),
        )
        .withColumn(
            "altitude_step",
            (F.col("level_km") - F.lag("level_km").over(satellite_day_window()))
            / F.sqrt(gap_days),
        )
    )


def compute_robust_z_scores(features: DataFrame) -> DataFrame:
    """Replace each feature with its robust z-score, using the satellite's median and median absolute deviation.

    Large values are compressed with asinh, so that a single outlier does not dominate the fleet covariance.
    """
    sat_window = Window.partitionBy("satid")

    def scale_feature(name: str, min_scale: float) -> Column:
        return F.zeroifnull(
            F.asinh(F.col(name) / (F.median(F.abs(name)).over(sat_window) + min_scale))
        )

    centred = features.withColumns(
        {name: F.col(name) - F.median(name).over(sat_window) for name in FEATURE_SCALES}
    )
    z_scores = (
        scale_feature(name, min_scale).alias(name)
        for name, min_scale in FEATURE_SCALES.items()
    )
    return centred.select("satid", "day", "points", *z_scores)


def fit_precision_matrix(z_scores: DataFrame) -> list[list[float]]:
    """Compute the features' fleet-wide second-moment matrix in one aggregation and return its regularised inverse."""
    moment_exprs = (
        F.zeroifnull(F.avg(F.col(x) * F.col(y)))
        for x in FEATURE_SCALES
        for y in FEATURE_SCALES
    )
    moments = np.reshape(
        z_scores.agg(*moment_exprs).first(), (len(FEATURE_SCALES), len(FEATURE_SCALES))
    )
    return (
        np.linalg.inv(moments + _RIDGE * np.eye(len(FEATURE_SCALES)))
        .round(COEFFICIENT_DIGITS)
        .tolist()
    )


def rank_unusual_days(archive: DataFrame) -> DataFrame:
    """Return each satellite day with its ``score``, fleet-wide ``anomaly_rank`` and top contributing feature."""
    z_scores = checkpointed(compute_robust_z_scores(extract_daily_features(archive)))
    contributions = {
        name: F.col(name)
        * sum(weight * F.col(other) for weight, other in zip(weights, FEATURE_SCALES))
        for name, weights in zip(FEATURE_SCALES, fit_precision_matrix(z_scores))
    }
    labelled = (
        F.struct(value.alias("share"), F.lit(name).alias("trait"))
        for name, value in contributions.items()
    )
    scored = z_scores.withColumns(
        {
            "score": F.sqrt(F.abs(sum(contributions.values()))),
            "main_trait": F.greatest(*labelled)["trait"],
        }
    )
    order_cols = ["descending", "satid", "day"]
    sliced = slice_hot_keys(
        scored.withColumn("descending", -F.col("score")), [], order_cols
    )
    ranked = with_row_number(sliced, [], order_cols, "anomaly_rank")
    return ranked.select(
        "satid", "day", "anomaly_rank", "score", "main_trait", "points", *FEATURE_SCALES
    )


def orbit_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all satellite days by the anomaly score of their speed and altitude features."""
    return rank_unusual_days(read_table(spark, data_dir, "position_archive"))
