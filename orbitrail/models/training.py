"""Shared training utilities: the default time-based train/test split and logistic regression."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# By default, the named queries train on data before this cutoff and are evaluated on the rest.
TRAIN_BEFORE = datetime(2024, 12, 29, tzinfo=UTC)

# Task completion order affects the last digits of a floating-point sum. Rounding keeps results reproducible.
COEFFICIENT_DIGITS = 6


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], regularization: float
) -> Column | None:
    """Fit a logistic regression that predicts ``label``, weighting rows by ``weight``.

    Returns the probability as a column expression of the features, so scoring needs no vectors, or ``None``
    if there is no training data.
    """
    label = F.col("label").cast("double")
    weight = F.col("weight")
    positive_rate = train_df.agg(F.sum(label * weight) / F.sum(weight)).first()[0]
    if positive_rate is None:
        return None
    if positive_rate in (0, 1):
        return F.lit(positive_rate)

    estimator = LogisticRegression(
        weightCol="weight", regParam=regularization, tol=1e-4
    )
    model = estimator.fit(
        train_df.select(
            array_to_vector(F.array(*features)).alias("features"), label, weight
        )
    )
    intercept, *coefs = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (coef * F.col(name) for coef, name in zip(coefs, features)), F.lit(intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
