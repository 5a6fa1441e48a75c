"""Model that predicts when a satellite is in the Earth's shadow, used to impute missing eclipse flags."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import EARTH_RADIUS_KM, central_angle, orbit_radius
from orbitrail.functions.sun import subsolar_point
from orbitrail.models.training import TRAIN_BEFORE, fit_logistic
from orbitrail.operators.points import track_points
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)


def sun_clearance() -> Column:
    """Return the Sun's angle above the Earth's limb in degrees, as seen from the satellite."""
    zenith_angle = central_angle(
        F.col("satlatitude"), F.col("satlongitude"), *subsolar_point("timestamp")
    )
    return 180 - F.degrees(zenith_angle + F.asin(EARTH_RADIUS_KM / orbit_radius()))


def fit_eclipse_model(train_df: DataFrame) -> Column:
    """Fit the probability of ``eclipsed`` as an expression of ``clearance``; null if there is no training data.

    The model learns the source's clearance threshold for shadow, and how sharp it is, from the flags. Points
    are first binned to a tenth of a degree, so the regression iterates over a few thousand rows at most.
    """
    bins = train_df.groupBy(
        F.round("clearance", 1).alias("clearance"), F.col("eclipsed").alias("label")
    )
    model = fit_logistic(
        checkpointed(bins.agg(F.count("*").alias("weight"))),
        ["clearance"],
        regularization=1e-5,
    )
    return F.lit(None).cast("double") if model is None else model


def eclipse_flag_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the eclipse probability of every point that has no flag or falls after the training period."""
    archive = read_table(spark, data_dir, "position_archive")
    eclipsed = F.col("eclipsed")
    points = track_points(archive, eclipsed=F.bool_or(eclipsed))
    points = checkpointed(
        points.select(
            "satid", "timestamp", eclipsed, sun_clearance().alias("clearance")
        )
    )
    in_training = eclipsed.isNotNull() & (
        F.col("timestamp") < int(train_before.timestamp())
    )
    scored = points.where(~in_training).withColumn(
        "probability", fit_eclipse_model(points.where(in_training))
    )

    is_correct = (F.col("probability") >= 0.5) == eclipsed
    log.info(
        "accuracy on flagged points outside training: %s",
        scored.agg(F.avg(is_correct.cast("int"))).first()[0],
    )
    return scored.drop("clearance")
