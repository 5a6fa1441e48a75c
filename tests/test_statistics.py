"""Tests for the daily statistics job, outlier clipping and sketch error bounds."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from orbitrail.functions.utc import utc_date
from orbitrail.plans.statistics import daily, fleet
from orbitrail.schemas import ARCHIVE, DAILY_STATS, FEED
from orbitrail.sources.archive import HourlyArchive
from orbitrail.sources.keyed_table import ParquetTable
from tests.comparison import assert_rows, group_and_sort_by_time, run_sql, run_named_sql
from tests.rows import (
    DAY,
    NEW_YEAR,
    read_parquet_bytes,
    fix,
    make_df,
    corrupt_files,
    moment,
    collect_sorted_rows,
    write_capture,
)


@pytest.fixture(scope="module")
def crowded_capture(tmp_path_factory):
    """Write a capture with far more speeds per satellite and satellites per region than a sketch stores exactly."""
    rng = Random(10)
    rows = [
        fix(0, NEW_YEAR + step, speed_km_s=rng.expovariate(0.1))
        for step in range(60_000)
    ]
    rows += [
        fix(rng.randrange(90_000), NEW_YEAR + rng.randrange(10) * DAY, 90.0, 180.0)
        for _ in range(90_000)
    ]
    return write_capture(tmp_path_factory.mktemp("crowded"), position_archive=rows)


@pytest.fixture(params=["small_capture", "awkward_capture", "crowded_capture"])
def sketched(request):
    return request.getfixturevalue(request.param)


def test_daily_job_selects_one_name_reports_row_counts_and_is_idempotent(
    spark, tmp_path
):
    names_by_satid = {
        1: ["RARE", "USUAL", "USUAL"],
        2: [None, "b", "B"],
        None: ["NOBODY"],
    }
    rows = [
        fix(satid, NEW_YEAR, satname=name, speed_km_s=7.0)
        for satid, names in names_by_satid.items()
        for name in names
    ]
    table = ParquetTable(spark, str(tmp_path), DAILY_STATS)
    for _ in range(2):
        report = daily.update_daily_stats(make_df(spark, ARCHIVE, rows), table)
        assert report == daily.DailyStatsReport(aggregated_rows=6, written_rows=2)
        assert collect_sorted_rows(
            table.read(), "satid", "satname", "total_records"
        ) == [(1, "USUAL", 2), (2, "B", 1)]


def test_daily_job_logs_missing_archive_and_writes_nothing(spark, tmp_path, caplog):
    table = ParquetTable(spark, f"{tmp_path}/table", DAILY_STATS)
    assert daily.update_daily_stats(
        HourlyArchive(spark, f"{tmp_path}/missing").read(), table
    ) == (0, 0)
    assert "nothing was written" in caplog.text
    assert read_parquet_bytes(tmp_path) == {}


def test_daily_stats_prunes_columns_pushes_down_filter_and_shuffles_once(
    spark, small_capture, capsys
):
    daily.daily_stats(spark, small_capture).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(speed_km_s)]" in plan
    assert (
        "struct<satname:string,satid:bigint,sataltitude:double,timestamp:int,speed_km_s:double>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_refresh_reads_only_affected_date_partitions(spark, tmp_path):
    stored_df = make_df(
        spark,
        ARCHIVE,
        [fix(1, NEW_YEAR + day * DAY, speed_km_s=7.0) for day in range(2)],
    )
    dated_df = stored_df.withColumn("date", utc_date("timestamp"))
    dated_df.write.parquet(f"{tmp_path}/archive", partitionBy="date")
    corrupt_files(read_parquet_bytes(tmp_path / "archive" / "date=2025-01-02"))

    new_rows = [
        fix(1, NEW_YEAR + step, fix_id=step, arrived_at=moment(NEW_YEAR))
        for step in (1, 2)
    ]
    archive_df = spark.read.schema(dated_df.schema).parquet(f"{tmp_path}/archive")
    refreshed_df = daily.refresh_affected_days(
        make_df(spark, FEED, new_rows), archive_df
    )
    assert collect_sorted_rows(
        refreshed_df, "avg_speed", "total_records", "new_records"
    ) == [(3.5, 2, 1)]


def test_sigma_clipping_matches_iterative_reference(spark, capture):
    expected = []
    readings = run_named_sql("speed_readings", capture).to_pylist()
    daily_groups = group_and_sort_by_time(
        readings, lambda row: (row["satid"], moment(row["timestamp"]).date())
    )
    for (satid, day), day_readings in daily_groups.items():
        speeds, iterations = [row["speed_km_s"] for row in day_readings], 0
        while True:
            mean, max_deviation = statistics.mean(speeds), max(
                3 * statistics.pstdev(speeds), 0.01
            )
            inliers = [speed for speed in speeds if abs(speed - mean) <= max_deviation]
            if inliers == speeds:
                break
            speeds, iterations = inliers, iterations + 1
        metrics = {
            "readings": len(day_readings),
            "kept": len(speeds),
            "rounds": iterations,
            "clipped_speed": mean,
        }
        expected.append({"satid": satid, "day": day, **metrics})
    assert_rows(daily.clipped_daily_speed(spark, capture).toArrow(), expected)


def test_sigma_clipping_keeps_speed_at_exactly_three_standard_deviations(spark):
    rows = [
        fix(satid, NEW_YEAR + step, speed_km_s=7.3)
        for satid in range(40)
        for step in range(1, 10)
    ]
    rows += [fix(satid, NEW_YEAR, speed_km_s=satid / 7) for satid in range(40)]
    assert set(
        collect_sorted_rows(
            daily.clip_daily_speeds(make_df(spark, ARCHIVE, rows)), "kept"
        )
    ) == {(10,)}


def test_approx_speed_quantiles_rank_error_is_within_half_a_percent(spark, sketched):
    base_query = "SELECT satid, list(speed_km_s ORDER BY speed_km_s) AS speeds FROM position_archive"
    reference = run_sql(
        f"{base_query} WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL GROUP BY satid",
        sketched,
    )
    speeds_by_satid = {row["satid"]: row["speeds"] for row in reference.to_pylist()}
    estimates = fleet.approx_speed_quantiles(spark, sketched).collect()
    assert sorted(row.satid for row in estimates) == sorted(speeds_by_satid)
    for satid, record_count, *quantiles in estimates:
        assert record_count == len(speeds_by_satid[satid])
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * record_count), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * record_count) + 1, record_count
            )
            assert (
                speeds_by_satid[satid][min_rank - 1]
                <= estimate
                <= speeds_by_satid[satid][max_rank - 1]
            )


def test_approx_satellites_overhead_is_within_five_percent_of_exact_count(
    spark, sketched
):
    base_query = 'FROM position_archive WHERE satid IS NOT NULL AND "timestamp" > 0'
    satids_by_cell_day = defaultdict(list)
    for row in run_sql(
        f"{base_query} AND abs(satlatitude) <= 90 AND abs(satlongitude) <= 180",
        sketched,
    ).to_pylist():
        cell = (
            min(row["satlatitude"] // 30 * 30, 60),
            (row["satlongitude"] // 30 * 30 + 180) % 360 - 180,
        )
        satids_by_cell_day[(*cell, moment(row["timestamp"]).date())].append(
            row["satid"]
        )

    estimates = fleet.approx_satellites_overhead(spark, sketched).collect()
    assert sorted(row[:3] for row in estimates) == sorted(satids_by_cell_day)
    for *cell, day, record_count, daily_estimate, weekly_estimate in estimates:
        trailing_week = [
            satids_by_cell_day.get((*cell, day - timedelta(days=days_ago)), [])
            for days_ago in range(7)
        ]
        assert record_count == len(trailing_week[0])
        assert daily_estimate == pytest.approx(len(set(trailing_week[0])), rel=0.05)
        assert weekly_estimate == pytest.approx(
            len(set().union(*trailing_week)), rel=0.05
        )


def test_rollup_record_totals_match_across_aggregation_levels(spark, awkward_capture):
    level_totals_df = (
        fleet.stats_rollup(spark, awkward_capture)
        .groupBy("scope", "grain")
        .agg(F.sum("total_records"))
    )
    totals = [row[-1] for row in level_totals_df.collect()]
    assert totals == totals[:1] * 6
