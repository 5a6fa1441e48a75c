"""Tests for the hourly archive and its append, compaction and backfill jobs."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orbitrail.plans.archive import upkeep
from orbitrail.schemas import ARCHIVE, FEED, PARTITION_COLUMNS
from orbitrail.sources.archive import ARCHIVE_WITH_PROVENANCE, HourlyArchive
from orbitrail.sources.capture import read_table
from tests.comparison import assert_same_rows
from tests.rows import (
    NEW_YEAR,
    archived,
    read_parquet_bytes,
    fix,
    make_df,
    corrupt_files,
    moment,
    collect_sorted_rows,
    write_capture,
)

HOUR = 3600


@pytest.fixture
def archive(spark, tmp_path):
    """Create an archive with one row in each of the four hours around New Year and one with a null timestamp."""
    rows = [fix(hour, NEW_YEAR + hour * HOUR) for hour in (-2, -1, 0, 1)] + [
        fix(9, None)
    ]
    return HourlyArchive.holding(
        make_df(spark, ARCHIVE, [archived(row) for row in rows]), f"{tmp_path}/archive"
    )


def test_rows_are_partitioned_by_event_hour(archive):
    partitions = {
        str(path.parent.relative_to(archive.path))
        for path in read_parquet_bytes(archive.path)
    }
    assert {
        partition for partition in partitions if "DEFAULT_PARTITION" not in partition
    } == {
        "year=2024/month=12/day=31/hour=22",
        "year=2024/month=12/day=31/hour=23",
        "year=2025/month=1/day=1/hour=0",
        "year=2025/month=1/day=1/hour=1",
    }
    assert collect_sorted_rows(
        archive.read().where("satid = 9"), "year", "month", "day", "hour"
    ) == [(None,) * 4]


def test_read_period_prunes_other_partitions(archive):
    corrupt_files(
        path
        for path in read_parquet_bytes(archive.path)
        if path.parent.name not in ("hour=23", "hour=0")
    )
    period_df = archive.read_period(datetime(2024, 12, 31, 23), datetime(2025, 1, 1, 1))
    assert collect_sorted_rows(period_df, "satid", "year", "hour") == [
        (-1, 2024, 23),
        (0, 2025, 0),
    ]


def test_missing_archive_and_empty_period_return_no_rows(spark, archive, tmp_path):
    missing_archive = HourlyArchive(spark, f"{tmp_path}/missing")
    period = (datetime(2020, 1, 1), datetime(2020, 1, 3))
    for df in (
        missing_archive.read(),
        missing_archive.read_period(*period),
        archive.read_period(*period),
    ):
        assert (df.columns, df.count()) == (ARCHIVE.names, 0)


def test_reads_legacy_int32_ids_and_zoned_timestamps_alongside_current_schema(
    spark, archive
):
    legacy_columns = {
        "satid": F.col("satid").cast("int"),
        "datetime": F.timestamp_seconds("timestamp"),
    }
    legacy_df = make_df(spark, ARCHIVE, [archived(fix(77, NEW_YEAR))]).withColumns(
        legacy_columns
    )
    legacy_df.write.parquet(archive.path, mode="append", partitionBy=PARTITION_COLUMNS)
    first_hour_df = archive.read().where("hour = 0")
    assert collect_sorted_rows(first_hour_df, "satid", "datetime") == [
        (0, moment(NEW_YEAR)),
        (77, moment(NEW_YEAR)),
    ]


def test_appending_late_rows_leaves_existing_files_unchanged(spark, archive):
    files_before = read_parquet_bytes(archive.path)
    late_rows = [
        fix(5, NEW_YEAR - step, fix_id=step, arrived_at=moment(NEW_YEAR + 40 * HOUR))
        for step in (1, 2)
    ]
    upkeep.append_feed(archive, make_df(spark, FEED, late_rows))
    assert files_before.items() < read_parquet_bytes(archive.path).items()
    assert collect_sorted_rows(
        archive.read().where("satid = 5"), "day", "hour", "speed_km_s"
    ) == [(31, 23, None), (31, 23, 0.0)]


@pytest.mark.parametrize(("stored", "needs_join"), [(0, False), (2, True), (4, False)])
def test_only_partially_stored_load_is_joined_to_archive(
    spark, archive, capsys, stored, needs_join
):
    positions = [
        *[fix(1, NEW_YEAR, message_id=1)] * 2,
        fix(None, NEW_YEAR, message_id=2),
        fix(1, None, message_id=3),
    ]
    rows = [
        archived({**row, "load_id": "load", "position_index": 0}) for row in positions
    ]
    load_df = make_df(spark, ARCHIVE_WITH_PROVENANCE, rows)
    archive.append(
        make_df(spark, ARCHIVE_WITH_PROVENANCE, rows[:stored]).union(
            load_df.withColumn("load_id", F.lit("another"))
        )
    )

    missing_df = archive.missing_from_load(load_df, "load")
    missing_df.explain()
    assert ("Join" in capsys.readouterr().out) == needs_join
    assert collect_sorted_rows(missing_df, "message_id") == [
        (row["message_id"],) for row in rows[stored:]
    ]


def test_compaction_limits_rows_per_file_preserves_source_and_is_idempotent(
    spark, archive, tmp_path
):
    large_partition_df = make_df(
        spark, ARCHIVE, [archived(fix(7, NEW_YEAR + step)) for step in range(1, 250)]
    )
    archive.append(large_partition_df)
    archive.append(large_partition_df)
    source_files = read_parquet_bytes(archive.path)
    compacted, recompacted = (
        HourlyArchive(spark, f"{tmp_path}/{name}") for name in ("once", "twice")
    )

    first_report_df = upkeep.compact_archive(
        archive.read(), compacted, rows_per_file=100
    )
    assert collect_sorted_rows(
        first_report_df.where("hour = 0"), "rows_before", "rows_after"
    ) == [(499, 250)]
    assert (
        max(
            spark.read.parquet(str(path)).count()
            for path in read_parquet_bytes(compacted.path)
        )
        <= 100
    )
    assert read_parquet_bytes(archive.path) == source_files

    second_report_df = upkeep.compact_archive(compacted.read(), recompacted)
    assert second_report_df.where(
        "rows_before != rows_after OR files_after != 1"
    ).isEmpty()
    assert_same_rows(recompacted.read().toArrow(), archive.read().distinct().toArrow())


def test_compaction_does_not_overwrite_existing_archive(archive):
    files_before = read_parquet_bytes(archive.path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        upkeep.compact_archive(archive.read(), archive)
    assert read_parquet_bytes(archive.path) == files_before


def test_backfill_updates_only_null_speeds_and_is_idempotent(spark, awkward_capture):
    stored_df = read_table(spark, awkward_capture, "position_archive")
    backfilled_df, updates_df = upkeep.backfill_speeds(stored_df)
    assert not updates_df.isEmpty()
    assert_same_rows(
        backfilled_df.drop("speed_km_s").toArrow(),
        stored_df.drop("speed_km_s").toArrow(),
    )
    assert stored_df.dropna(subset="speed_km_s").exceptAll(backfilled_df).isEmpty()
    assert upkeep.find_missing_speeds(backfilled_df).isEmpty()


def test_backfill_output_is_partitioned_by_hour(spark, tmp_path):
    rows = [archived(fix(1, NEW_YEAR + step, 0.0, 0.05 * step)) for step in (-1, 0)]
    upkeep.speed_backfill(
        spark,
        write_capture(tmp_path, position_archive=rows),
        target=f"{tmp_path}/repaired",
    )
    first_hour_df = HourlyArchive(spark, f"{tmp_path}/repaired").read_period(
        datetime(2025, 1, 1), datetime(2025, 1, 1, 1)
    )
    assert collect_sorted_rows(first_hour_df, "timestamp", "speed_km_s") == [
        (NEW_YEAR, pytest.approx(5.9088, abs=1e-4))
    ]
