"""Daily altitude forecasts for low-orbit satellites, used to anticipate orbital decay."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.plans.statistics.trends import (
    satellite_day_window,
    select_low_orbit_days,
)
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

# Number of preceding daily altitude changes used to estimate a satellite's drift.
HISTORY_ROWS = 14

# Weight of the fleet-wide drag prior, as an equivalent number of the satellite's daily observations.
FLEET_WEIGHT = 0.5


def with_satellite_drift(days: DataFrame) -> DataFrame:
    """Add ``own_drift``, the median of the preceding ``own_days`` daily changes. The median is robust to burns."""
    lookback = satellite_day_window().rowsBetween(-HISTORY_ROWS, -1)
    return days.withColumn(
        "drift", (F.col("altitude_km") - F.col("previous_km")) / F.col("days_since")
    ).withColumns(
        {
            "own_drift": F.percentile("drift", 0.5).over(lookback),
            "own_days": F.count("drift").over(lookback),
        }
    )


def fit_drag_model(training: DataFrame) -> Column:
    """Fit fleet-wide daily drift against ``previous_km``. The fit is log-linear, as air density falls exponentially."""
    log_decay = F.log(-F.col("own_drift"))
    altitude = F.col("previous_km")
    fit_exprs = (
        F.round(F.regr_slope(log_decay, altitude), 8),
        F.round(F.regr_intercept(log_decay, altitude), 6),
    )
    slope, intercept, max_log_decay = (
        training.where(F.col("own_drift") < 0).agg(*fit_exprs, F.max(log_decay)).first()
    )
    if slope is None:
        return F.lit(0.0)
    return -F.exp(F.least(intercept + slope * altitude, F.lit(max_log_decay)))


def forecast_altitudes(daily_stats: DataFrame, train_before: date) -> DataFrame:
    """Forecast the altitude for each recorded low-orbit day on or after ``train_before``, using only earlier days.

    The previous altitude is extrapolated using the satellite's drift, shrunk towards the fleet-wide drag estimate
    at that altitude. The shorter the satellite's history, the stronger the shrinkage.
    """
    days = checkpointed(
        with_satellite_drift(select_low_orbit_days(daily_stats)).where(
            F.col("previous_km").isNotNull()
        )
    )
    in_training = F.col("day") < train_before
    history_count = F.col("own_days")
    fleet_drift = fit_drag_model(days.where(in_training))
    drift = (history_count * F.zeroifnull("own_drift") + FLEET_WEIGHT * fleet_drift) / (
        history_count + FLEET_WEIGHT
    )
    forecast = F.col("previous_km") + drift * F.col("days_since")
    return days.where(~in_training).select(
        "satid", "day", "altitude_km", "previous_km", forecast.alias("forecast_km")
    )


def altitude_forecast(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 12, 22)
) -> DataFrame:
    """Return the observed, forecast and previous daily altitude of each low-orbit satellite."""
    forecasts = forecast_altitudes(
        read_table(spark, data_dir, "served_daily_stats"), train_before
    )
    abs_errors = (
        F.abs(F.col(pred_col) - F.col("altitude_km"))
        for pred_col in ("forecast_km", "previous_km")
    )
    median_errors = forecasts.agg(
        *(F.percentile_approx(error, 0.5) for error in abs_errors)
    ).first()
    log.info(
        "median error in km: %s for the forecast, %s for the previous value",
        *median_errors
    )
    return forecasts
