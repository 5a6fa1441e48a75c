"""Tests for the ML models: accuracy on held-out data, absence of data leakage, and determinism."""

import itertools
import logging
import math
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitrail.models import (
    anomalies,
    decay,
    expected_speed,
    maneuvers,
    regimes,
    shadow,
)
from orbitrail.schemas import ARCHIVE, MANEUVER_LABELS
from orbitrail.session import setting
from orbitrail.sources.capture import read_table
from tests.comparison import assert_same_rows, run_sql, run_named_sql
from tests.rows import (
    DAY,
    NEW_YEAR,
    fix,
    make_df,
    moment,
    make_orbit_position,
    collect_sorted_rows,
    write_capture,
)

# Train/test split: the models train on data from before 2024-12-29.
SPLIT_TIMESTAMP = NEW_YEAR - 3 * DAY


@pytest.fixture
def reports(caplog):
    caplog.set_level(logging.INFO, logger="orbitrail")
    return caplog


def run_with_determinism_check(query, spark, data_dir):
    """Run the query with two shuffle partition counts, assert the results match, and return a pandas DataFrame."""
    result = query(spark, data_dir).toArrow()
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert_same_rows(query(spark, data_dir).toArrow(), result)
    return result.to_pandas()


def load_points_with_aggregate(agg_expr, data_dir):
    """Load track points with a ``value`` column that aggregates the archive rows per satellite and timestamp."""
    aggregates = run_sql(
        f'SELECT satid, "timestamp", {agg_expr} AS value FROM position_archive GROUP BY ALL',
        data_dir,
    )
    return (
        run_named_sql("track_points", data_dir)
        .join(aggregates, ["satid", "timestamp"])
        .to_pandas()
    )


def median_absolute_error(predicted, actual):
    return (predicted - actual).abs().median()


def pairwise_auc(positive_scores, negative_scores):
    """Return the ROC AUC: the fraction of positive/negative pairs ranked correctly, with ties counting as half."""
    return np.mean(
        [
            (np.sign(pos - neg) + 1) / 2
            for pos, neg in itertools.product(positive_scores, negative_scores)
        ]
    )


def sorted_keys(pdf):
    return sorted(zip(pdf.satid, pdf.timestamp))


def test_expected_speed_outperforms_constant_baseline(spark, medium_capture, reports):
    points = load_points_with_aggregate("min(speed_km_s)", medium_capture).dropna(
        subset="value"
    )
    baseline = points[points.timestamp < SPLIT_TIMESTAMP].value.median()
    result = run_with_determinism_check(
        expected_speed.expected_speed_model, spark, medium_capture
    )
    assert sorted_keys(result) == sorted_keys(
        points[points.timestamp >= SPLIT_TIMESTAMP]
    )
    assert (
        median_absolute_error(result.expected_speed, result.speed_km_s)
        < median_absolute_error(baseline, result.speed_km_s) / 10
    )
    assert "for the model" in reports.text


def test_expected_speed_ignores_held_out_speeds_and_handles_unseen_satellites(
    spark, tmp_path
):
    train_rows = [
        make_orbit_position(1, SPLIT_TIMESTAMP - step, speed_km_s=7.3)
        for step in range(1, 20)
    ]
    predictions = []
    for folder, test_speed in (("usual", 7.3), ("wild", 900.0)):
        test_rows = [
            make_orbit_position(satid, SPLIT_TIMESTAMP, speed_km_s=test_speed)
            for satid in (1, 2)
        ]
        capture = write_capture(
            tmp_path / folder, position_archive=train_rows + test_rows
        )
        predictions.append(
            collect_sorted_rows(
                expected_speed.expected_speed_model(spark, capture),
                "satid",
                "expected_speed",
            )
        )
    assert (
        predictions[0]
        == predictions[1]
        == [(1, pytest.approx(7.3, abs=0.01)), (2, pytest.approx(7.3, abs=0.01))]
    )


def test_eclipse_model_predicts_held_out_and_unlabeled_points(
    spark, medium_capture, reports
):
    points = load_points_with_aggregate("bool_or(eclipsed)", medium_capture)
    result = run_with_determinism_check(
        shadow.eclipse_flag_model, spark, medium_capture
    )
    labeled = result.dropna(subset="eclipsed")
    assert sorted_keys(result) == sorted_keys(
        points[(points.timestamp >= SPLIT_TIMESTAMP) | points.value.isna()]
    )
    assert result.probability.between(0, 1).all()
    assert ((labeled.probability >= 0.5) == labeled.eclipsed).mean() > 0.98
    assert "accuracy" in reports.text


def test_predictions_are_null_only_without_training_points(spark, tmp_path):
    test_row = fix(1, SPLIT_TIMESTAMP, speed_km_s=7.0, eclipsed=False)
    no_training_capture = write_capture(
        tmp_path / "untrained", position_archive=[test_row]
    )
    single_sample_rows = [
        test_row,
        fix(2, SPLIT_TIMESTAMP - 1, speed_km_s=0.0, eclipsed=True),
    ]
    single_sample_capture = write_capture(
        tmp_path / "barely", position_archive=single_sample_rows
    )
    assert (
        expected_speed.expected_speed_model(spark, no_training_capture)
        .first()
        .expected_speed
        is None
    )
    assert (
        shadow.eclipse_flag_model(spark, no_training_capture).first().probability
        is None
    )
    assert math.isfinite(
        expected_speed.expected_speed_model(spark, single_sample_capture)
        .first()
        .expected_speed
    )
    assert (
        shadow.eclipse_flag_model(spark, single_sample_capture).first().probability
        == 1.0
    )


def test_maneuver_classifier_scores_positive_intervals_higher(
    spark, medium_capture, reports
):
    result = run_with_determinism_check(
        maneuvers.maneuver_classifier, spark, medium_capture
    )
    non_training_labels = run_sql(
        f"FROM maneuver_labels WHERE maneuvered IS NULL OR end_ts >= {SPLIT_TIMESTAMP}",
        medium_capture,
    )
    assert sorted(result.label_id) == sorted(
        non_training_labels["label_id"].to_pylist()
    )
    assert result.score.between(0, 1).all()

    positive_scores, negative_scores = (
        result.score[result.maneuvered == label] for label in (True, False)
    )
    auc = pairwise_auc(positive_scores, negative_scores)
    assert auc > 0.85
    assert float(reports.messages[-1].split()[-1]) == pytest.approx(auc)


def test_held_out_labels_do_not_affect_maneuver_scores(spark, small_capture, tmp_path):
    labels = run_sql("FROM maneuver_labels", small_capture).to_pylist()
    for label in labels:
        if label["end_ts"] >= SPLIT_TIMESTAMP:
            label["maneuvered"] = not label["maneuvered"]
    archive = run_sql("FROM position_archive", small_capture).to_pylist()
    flipped_capture = write_capture(
        tmp_path, maneuver_labels=labels, position_archive=archive
    )
    score_dfs = (
        maneuvers.maneuver_classifier(spark, data_dir).drop("maneuvered")
        for data_dir in (small_capture, flipped_capture)
    )
    assert_same_rows(*(df.toArrow() for df in score_dfs))


def test_trend_feature_detects_burn_in_interval_under_five_minutes(spark):
    rows = [
        make_orbit_position(
            satid, NEW_YEAR + step, 500.0 + altitude_gain_km * (step >= 30)
        )
        for satid, altitude_gain_km in ((1, 0.0), (2, 5.0))
        for step in range(60)
    ]
    rows[10] = {**rows[10], "satlongitude": rows[10]["satlongitude"] + 0.005}
    labels = [
        {
            "label_id": satid,
            "satid": satid,
            "start_ts": NEW_YEAR,
            "end_ts": NEW_YEAR + 59,
        }
        for satid in (1, 2)
    ]
    features_df = maneuvers.with_features(
        make_df(spark, MANEUVER_LABELS, labels), make_df(spark, ARCHIVE, rows)
    )
    (_, coast_trend), (_, burn_trend) = collect_sorted_rows(
        features_df, "satid", "trend"
    )
    assert coast_trend < 0.01 and burn_trend > 2


def test_maneuver_classifier_returns_default_score_without_positions_or_training_data(
    spark, tmp_path
):
    labels = [
        {
            "label_id": 1,
            "satid": 1,
            "start_ts": NEW_YEAR,
            "end_ts": NEW_YEAR - 1,
            "maneuvered": True,
        }
    ]
    scored_df = maneuvers.maneuver_classifier(
        spark, write_capture(tmp_path, maneuver_labels=labels)
    )
    assert collect_sorted_rows(scored_df, "score") == [(0.5,)]


def test_altitude_forecast_outperforms_previous_value_baseline(
    spark, medium_capture, reports
):
    result = run_with_determinism_check(decay.altitude_forecast, spark, medium_capture)
    assert len(result) >= 100 and np.isfinite(result.forecast_km).all()
    actual = result.altitude_km
    assert (
        median_absolute_error(result.forecast_km, actual)
        < median_absolute_error(result.previous_km, actual) / 2
    )
    assert "for the previous value" in reports.text


def test_altitude_forecast_does_not_leak_same_day_or_future_data(spark, capture):
    daily_stats_df = read_table(spark, capture, "served_daily_stats")
    change_date = date(2024, 12, 26)
    perturbed_altitude = F.col("max_altitude") + F.when(
        F.col("day") >= change_date, 30.0
    ).otherwise(0.0)
    forecast_dfs = [
        decay.forecast_altitudes(df, date(2024, 12, 22)).where(
            F.col("day") <= change_date
        )
        for df in (
            daily_stats_df,
            daily_stats_df.withColumn("max_altitude", perturbed_altitude),
        )
    ]
    original_rows, perturbed_rows = (
        collect_sorted_rows(df, "satid", "day", "forecast_km") for df in forecast_dfs
    )
    assert original_rows and original_rows == perturbed_rows
    assert all(math.isfinite(forecast) for *_, forecast in original_rows)


def test_regime_clusters_are_compact_converged_and_ordered_by_altitude(
    spark, medium_capture
):
    result = run_with_determinism_check(
        regimes.orbit_regime_clusters, spark, medium_capture
    )
    features = np.column_stack([np.log(result.median_altitude), result.median_speed])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[result.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.cluster_id).all()
    assert squared_distances.min(axis=1).sum() < 0.15 * (features**2).sum()
    assert result.groupby("cluster_id").median_altitude.mean().is_monotonic_increasing


def test_orbit_medians_are_exact(spark, capture):
    statement = """
        SELECT satid, median(sataltitude) AS median_altitude, median(speed_km_s) AS median_speed FROM position_archive
        WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL AND sataltitude > 0 GROUP BY satid"""
    medians_df = regimes.compute_orbit_medians(
        read_table(spark, capture, "position_archive")
    )
    assert_same_rows(medians_df.toArrow(), run_sql(statement, capture))


@pytest.mark.parametrize(
    ("altitudes", "clusters"),
    [([500.0] * 3, [0, 0, 0]), ([900.0, 500.0, 900.0], [1, 0, 1])],
)
def test_satellites_with_identical_features_share_a_cluster(spark, altitudes, clusters):
    rows = [
        fix(satid, NEW_YEAR, altitude=altitude_km, speed_km_s=7.1)
        for satid, altitude_km in enumerate(altitudes)
    ]
    clustered_df = regimes.cluster_orbits(
        regimes.compute_orbit_medians(make_df(spark, ARCHIVE, rows))
    )
    assert collect_sorted_rows(clustered_df, "satid", "cluster_id") == list(
        enumerate(clusters)
    )


def test_injected_anomalies_rank_first_ahead_of_normal_high_orbit(spark):
    rng = Random(11)
    rows = []
    for satid, day, step in itertools.product(range(8), range(12), range(10)):
        altitude = (20_000.0 if satid == 0 else 500.0) - 0.05 * day + rng.gauss(0, 0.02)
        altitude += 8.0 if satid == 1 and day >= 6 else 0.0
        speed = math.sqrt(398_600 / (6371 + altitude)) * (
            40 if (satid, day, step) == (2, 3, 4) else 1
        )
        rows.append(
            fix(
                satid,
                NEW_YEAR + day * DAY + step,
                20.0,
                0.0,
                altitude,
                speed_km_s=speed,
            )
        )
    rows += [
        fix(9, NEW_YEAR),
        fix(None, NEW_YEAR, speed_km_s=7.0),
        fix(3, NEW_YEAR, altitude=-1.0),
        *rows[:50],
    ]

    scored_df = anomalies.rank_unusual_days(make_df(spark, ARCHIVE, rows))
    ranked_rows = collect_sorted_rows(
        scored_df, "anomaly_rank", "satid", "day", "main_trait"
    )
    injected_anomalies = {
        (1, date(2025, 1, 7), "altitude_step"),
        (2, date(2025, 1, 4), "speed_surge"),
    }
    assert [rank for rank, *_ in ranked_rows] == list(range(1, 8 * 12 + 2))
    assert {row[1:] for row in ranked_rows[:2]} == injected_anomalies


def test_days_flagged_by_rule_based_checks_have_higher_anomaly_scores(
    spark, medium_capture
):
    spikes = run_named_sql("position_spikes", medium_capture).to_pylist()
    flagged_keys = {(row["satid"], moment(row["timestamp"]).date()) for row in spikes}
    flagged_keys |= {
        (row["satid"], row["day"])
        for row in run_named_sql("maneuver_detection", medium_capture).to_pylist()
    }
    result = run_with_determinism_check(
        anomalies.orbit_anomaly_scores, spark, medium_capture
    )
    is_flagged = np.array(
        [key in flagged_keys for key in zip(result.satid, result.day)]
    )
    assert pairwise_auc(result.score[is_flagged], result.score[~is_flagged]) > 0.85
