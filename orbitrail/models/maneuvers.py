"""Train a classifier on labelled track intervals to detect maneuvers."""

import logging
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.utc import DAY_S, day_number
from orbitrail.models.motion import (
    size_tolerance_km,
    get_valid_track_points,
    compute_size_changes,
    compute_leg_orbit_sizes,
)
from orbitrail.models.training import TRAIN_BEFORE, fit_logistic
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

INTERVAL_KEYS = ["satid", "start_ts", "end_ts"]
FEATURES = ["sharpest_step", "largest_rise", "trend", "length"]

# No burn changes orbit size by this much, so a larger deviation from the window median is a jump or a stale position.
FAULT_KM = 20


def with_features(labels: DataFrame, archive: DataFrame) -> DataFrame:
    """Add features for each interval's duration and change in orbit size.

    ``trend`` is a linear fit over all valid legs, even for short intervals. The step features compare consecutive
    five-minute medians to detect burns that cancel out and leave no trend. Both are normalized by the size change
    tolerated without a burn.
    """
    start, end = F.col("start_ts"), F.col("end_ts")
    legs = checkpointed(compute_leg_orbit_sizes(get_valid_track_points(archive)))
    day_bounds = legs.groupBy("satid").agg(
        F.min("day_no").alias("first_day"), F.max("day_no").alias("last_day")
    )
    first_day = F.greatest(day_number(start), "first_day")
    last_day = F.least(day_number(end), "last_day")
    interval_days = broadcast_if_small(
        labels.select(INTERVAL_KEYS)
        .distinct()
        .join(broadcast_if_small(day_bounds), "satid")
        .where(first_day <= last_day)
        .select(
            *INTERVAL_KEYS, F.explode(F.sequence(first_day, last_day)).alias("day_no")
        )
    )

    def group_by_interval(df: DataFrame, start_col: str) -> GroupedData:
        joined = df.join(interval_days, ["satid", "day_no"])
        return joined.where(
            (F.col(start_col) >= start) & (F.col("end.timestamp") <= end)
        ).groupBy(INTERVAL_KEYS)

    steps = group_by_interval(compute_size_changes(legs), "previous_ts").agg(
        F.max("step_ratio").alias("sharpest_step"),
        F.max(F.col("step_ratio") * F.signum("step_km")).alias("largest_rise"),
    )
    offset_s = F.col("end.timestamp").cast("long") - start
    duration_s = F.max(offset_s) - F.min(offset_s)
    change_km = F.abs(F.regr_slope("size_km", offset_s)) * duration_s
    trends = group_by_interval(
        legs.where(F.abs(F.col("size_km") - F.col("median_km")) <= FAULT_KM),
        "start.timestamp",
    ).agg(
        (change_km / size_tolerance_km(duration_s, F.max("off_circle_km"))).alias(
            "trend"
        )
    )
    features = labels.join(steps, INTERVAL_KEYS, "left").join(
        trends, INTERVAL_KEYS, "left"
    )
    features = features.withColumn("length", (end.cast("long") - start) / DAY_S)
    return features.withColumns(
        {name: F.log1p(F.greatest(name, F.lit(0.0))) for name in FEATURES}
    )


def score_intervals(training: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``score``, the predicted maneuver probability, falling back to 0.5 if no model can be trained."""
    examples = training.select(
        *FEATURES, F.col("maneuvered").alias("label"), F.lit(1.0).alias("weight")
    )
    model = fit_logistic(examples, FEATURES, regularization=0.01)
    return intervals.withColumn("score", F.lit(0.5) if model is None else model)


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC, with ties counted as half, or ``None`` unless both classes are present."""
    labelled = scored.select(
        "score", F.col("maneuvered").cast("double").alias("label")
    ).dropna()
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )


def maneuver_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return a maneuver score for each interval that has a null label or ends after the training period."""
    labels = read_table(spark, data_dir, "maneuver_labels")
    features = checkpointed(
        with_features(labels, read_table(spark, data_dir, "position_archive"))
    )
    in_training = F.col("maneuvered").isNotNull() & (
        F.col("end_ts") < int(train_before.timestamp())
    )
    scored = score_intervals(features.where(in_training), features.where(~in_training))
    log.info(
        "share of correctly ordered pairs outside training: %s", compute_roc_auc(scored)
    )
    return scored.select("label_id", "satid", "maneuvered", "score")
