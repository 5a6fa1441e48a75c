"""Tests for keyed serving tables and their setup and migration jobs."""

import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orbitrail.plans.serving.tables import (
    MigrationReport,
    SetupReport,
    ensure_table,
    migrate_legacy_rows,
)
from orbitrail.schemas import (
    BIGINT,
    DAILY_STATS,
    INT,
    LEGACY_POSITIONS,
    POSITIONS,
    STRING,
    TableDefinition,
    struct_of,
)
from orbitrail.sources.cassandra import CassandraTable
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.streaming.batches import upsert_totals
from tests.rows import (
    DAY,
    NEW_YEAR,
    read_parquet_bytes,
    fix,
    make_df,
    corrupt_files,
    moment,
    collect_sorted_rows,
)


def make_serving_rows(spark, *rows, day=0):
    """Build a positions DataFrame from (satid, name) pairs, timestamped at midnight ``day`` days after NEW_YEAR."""
    return make_df(
        spark,
        POSITIONS.schema,
        [fix(satid, NEW_YEAR + day * DAY, satname=name) for satid, name in rows],
    )


def read_satellite_names(table):
    return collect_sorted_rows(table.read(), "satid", "satname")


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable.holding(
        make_serving_rows(spark, (1, "stored"), (2, "stored"), (3, "stored")),
        str(tmp_path),
        POSITIONS,
    )


def test_latest_upsert_replaces_entire_row(spark, table):
    snapshot_df = table.read()
    table.upsert(make_serving_rows(spark, (2, "first"), (3, "first"), (4, "first")))
    table.upsert(make_serving_rows(spark, (3, None), (5, "second")))
    assert read_satellite_names(table) == [
        (1, "stored"),
        (2, "first"),
        (3, None),
        (4, "first"),
        (5, "second"),
    ]
    assert collect_sorted_rows(snapshot_df, "satname") == [("stored",)] * 3


def test_upsert_heavy_day_is_scanned_once_and_preserves_null_keys_and_untouched_duplicates(
    spark, tmp_path, capsys
):
    stored_df = make_serving_rows(
        spark, (None, "stored"), (1, "twice"), (1, "twice"), (2, "twice"), (2, "twice")
    )
    table = ParquetTable.holding(stored_df, str(tmp_path), POSITIONS)
    table.upsert(
        make_serving_rows(
            spark, (None, "first"), (2, "first"), (3, "first"), (4, "first")
        )
    )
    table.upsert(make_serving_rows(spark))
    table.upsert(make_serving_rows(spark, (3, None), (5, "second")))
    table.read().explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    untouched = [(1, "twice"), (1, "twice")]
    assert read_satellite_names(table) == [
        (None, "first"),
        *untouched,
        (2, "first"),
        (3, None),
        (4, "first"),
        (5, "second"),
    ]


def test_large_base_is_filtered_by_anti_join_regardless_of_other_days(
    spark, tmp_path, capsys
):
    base_names = {satid: "stored" for satid in [None, *range(5000)]}
    table = ParquetTable.holding(
        make_serving_rows(spark, *base_names.items()), str(tmp_path), POSITIONS
    )
    table.upsert(
        make_serving_rows(spark, (1, "first"), (None, "first")).union(
            make_serving_rows(spark, (1, "first"), day=1)
        )
    )
    table.upsert(
        make_serving_rows(spark, (1, "second")).union(
            make_serving_rows(spark, (1, "second"), (2, "second"), day=1)
        )
    )
    table.upsert(
        make_serving_rows(spark, (2, "third"), day=1).union(
            make_serving_rows(spark, (3, "third"), day=2)
        )
    )
    table.read().explain()
    assert capsys.readouterr().out.count("LeftAnti") == 1

    names_by_day = [
        base_names | {None: "first", 1: "second"},
        {1: "second", 2: "third"},
        {3: "third"},
    ]
    expected = [
        (NEW_YEAR + day * DAY, *row)
        for day, names in enumerate(names_by_day)
        for row in names.items()
    ]
    assert (
        collect_sorted_rows(table.read(), "timestamp", "satid", "satname") == expected
    )


def test_failed_upsert_leaves_table_unchanged(spark, table):
    name_or_error = F.when(
        F.col("satid") == 4, F.raise_error("made-up failure")
    ).otherwise(F.col("satname"))
    failing_df = make_serving_rows(spark, (1, "new"), (4, "new")).withColumn(
        "satname", name_or_error
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.upsert(failing_df)
    table.upsert(make_serving_rows(spark, (2, "later")))
    assert read_satellite_names(table) == [(1, "stored"), (2, "later"), (3, "stored")]


def test_uncommitted_files_from_killed_writer_are_ignored(
    spark, table, tmp_path, monkeypatch
):
    files_before = read_parquet_bytes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(
            "orbitrail.sources.files.move", lambda *args: sys.exit("made-up kill")
        )
        table.upsert(make_serving_rows(spark, (1, "written but not named")))
    assert files_before.keys() < read_parquet_bytes(tmp_path).keys()
    ParquetTable(spark, str(tmp_path), POSITIONS).upsert(
        make_serving_rows(spark, (2, "later"))
    )
    assert read_satellite_names(table) == [(1, "stored"), (2, "later"), (3, "stored")]


def test_consolidate_preserves_rows_and_returns_superseded_directories(
    spark, table, tmp_path
):
    table.upsert(make_serving_rows(spark, (1, "first")))
    table.upsert(make_serving_rows(spark, (1, "second"), (4, "second")))
    rows_before = read_satellite_names(table)
    files_before = read_parquet_bytes(tmp_path)
    superseded = {
        Path(directory.removeprefix("file:")) for directory in table.consolidate()
    }
    assert (read_satellite_names(table), len(table.folder.version().parts)) == (
        rows_before,
        1,
    )
    assert superseded == {path.parent for path in files_before}
    assert files_before.items() < read_parquet_bytes(tmp_path).items()


def test_upserts_are_compacted_incrementally_without_rewriting_older_rows(
    spark, table, tmp_path
):
    files_before = read_parquet_bytes(tmp_path)
    writer = ParquetTable(spark, str(tmp_path), POSITIONS, merge_every=2)
    for batch_id in range(4, 9):
        writer.upsert(
            make_serving_rows(spark, (1, str(batch_id)), (batch_id, "once")),
            f"load{batch_id}",
        )
    assert [part.merged for part in table.folder.version().parts] == [
        True,
        True,
        True,
        False,
    ]
    assert [
        batch_id for batch_id in range(3, 10) if table.has_applied(f"load{batch_id}")
    ] == [4, 5, 6, 7, 8]
    assert len(table.folder.unused_folders()) == 2
    assert read_satellite_names(table) == [
        (1, "8"),
        (2, "stored"),
        (3, "stored"),
        *((satid, "once") for satid in range(4, 9)),
    ]
    assert files_before.items() < read_parquet_bytes(tmp_path).items()


def test_upsert_totals_and_read_period_prune_other_days(spark, table, tmp_path):
    table.upsert(
        make_serving_rows(spark, (1, "other"), day=-1).union(
            make_serving_rows(spark, (1, "other"))
        )
    )
    other_day_files = read_parquet_bytes(tmp_path)
    table.upsert(make_serving_rows(spark, (1, "a"), (2, "z"), day=1))
    corrupt_files(other_day_files)
    merge_exprs = [F.max(name).alias(name) for name in POSITIONS.schema.names[2:]]
    upsert_totals(
        table, make_serving_rows(spark, (1, "b"), (2, "b"), day=1), merge_exprs, "load"
    )
    assert collect_sorted_rows(
        table.read_period(date(2025, 1, 2), date(2025, 1, 2)), "satid", "satname"
    ) == [(1, "b"), (2, "z")]


def test_inactive_day_is_compacted_and_read_without_shuffle(
    spark, table, tmp_path, capsys
):
    writer = ParquetTable(spark, str(tmp_path), POSITIONS, merge_every=3)
    for day in range(4):
        writer.upsert(make_serving_rows(spark, (1, "new"), day=day))
    table.read().explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert read_satellite_names(table) == [
        *[(1, "new")] * 4,
        (2, "stored"),
        (3, "stored"),
    ]


def test_key_filter_is_pushed_down_to_every_file_scan(spark, table, capsys):
    table.upsert(make_serving_rows(spark, (1, "first")))
    table.upsert(make_serving_rows(spark, (1, "second")))
    table.read().where("satid = 1").explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert pushed_filters and all("EqualTo(satid,1)" in line for line in pushed_filters)


def test_ensure_table_creates_missing_table_once(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), DAILY_STATS)
    assert [ensure_table(table).created for _ in range(2)] == [True, False]
    reopened = ParquetTable(spark, str(tmp_path), DAILY_STATS)
    assert (reopened.read().schema, reopened.read().count()) == (DAILY_STATS.schema, 0)
    with pytest.raises(FileExistsError):
        reopened.create()


def test_ensure_table_adds_only_missing_columns_without_rewriting_files(
    spark, tmp_path
):
    old_definition = TableDefinition(
        struct_of(satid=BIGINT, timestamp=INT, SatName=STRING, eclipsed=INT),
        POSITIONS.key,
    )
    stored_df = make_df(
        spark,
        old_definition.schema,
        [{"satid": 1, "timestamp": 2, "SatName": " kept ", "eclipsed": 7}],
    )
    ParquetTable.holding(stored_df, str(tmp_path), old_definition)
    files_before = read_parquet_bytes(tmp_path)

    table = ParquetTable(spark, str(tmp_path), POSITIONS)
    added_columns = [
        "datetime",
        "satlatitude",
        "satlongitude",
        "sataltitude",
        "speed_km_s",
    ]
    assert ensure_table(table) == SetupReport(
        created=False, added_columns=added_columns
    )
    upgraded_revision = table.revision()
    assert ensure_table(table) == SetupReport(created=False, added_columns=[])
    assert (read_parquet_bytes(tmp_path), table.revision()) == (
        files_before,
        upgraded_revision,
    )
    assert collect_sorted_rows(table.read(), "*") == [
        (1, 2, " kept ", 7, *[None] * len(added_columns))
    ]


def test_migration_accounts_for_every_row_and_is_idempotent(spark, table):
    timestamps = [NEW_YEAR - 1, NEW_YEAR, NEW_YEAR + 300, NEW_YEAR + 601]
    legacy_df = make_df(
        spark,
        LEGACY_POSITIONS.schema,
        [fix(1, ts, satname="legacy") for ts in timestamps],
    )
    assert migrate_legacy_rows(legacy_df, table) == MigrationReport(
        added=1, without_speed=2, key_existed=1
    )
    assert migrate_legacy_rows(legacy_df, table) == MigrationReport(
        added=0, without_speed=2, key_existed=2
    )
    serving_rows = collect_sorted_rows(
        table.read().where("satid = 1"), "timestamp", "satname"
    )
    assert serving_rows == [(NEW_YEAR, "stored"), (NEW_YEAR + 300, "legacy")]


def test_cassandra_ddl_declares_primary_key(spark):
    keyspace_ddl, table_ddl = CassandraTable(
        spark, "live.fleet.daily_stats", DAILY_STATS, replicas=3
    ).creation_statements()
    assert keyspace_ddl == (
        "CREATE DATABASE IF NOT EXISTS `live`.`fleet`"
        " WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '3')"
    )
    assert table_ddl == (
        "CREATE TABLE IF NOT EXISTS `live`.`fleet`.`daily_stats` (`satid` bigint, `satname` string, `day` date,"
        " `avg_speed` double, `max_altitude` double, `min_altitude` double, `total_records` bigint)"
        " USING cassandra PARTITIONED BY (`satid`) TBLPROPERTIES (clustering_key = 'day.asc')"
    )


def test_catalog_table_evolves_schema_and_stores_utc_times_as_instants(spark):
    # Use a session catalog table in place of one backed by the Cassandra connector.
    spark.sql(
        "CREATE TABLE older_positions (`timestamp` int, satid bigint, satname string) USING parquet"
    )
    table = CassandraTable(spark, "spark_catalog.default.older_positions", POSITIONS)
    assert ensure_table(table).added_columns == POSITIONS.schema.names[3:]
    table.upsert(
        make_df(
            spark,
            POSITIONS.schema,
            [fix(1, NEW_YEAR, datetime=moment(NEW_YEAR), speed_km_s=7.0)],
        )
    )
    assert collect_sorted_rows(table.read(), "satid", "datetime", "speed_km_s") == [
        (1, moment(NEW_YEAR), 7.0)
    ]
    assert (
        spark.sql("SELECT unix_seconds(datetime) FROM older_positions").first()[0]
        == NEW_YEAR
    )
    assert not CassandraTable(
        spark, "spark_catalog.default.missing", POSITIONS
    ).exists()


def test_catalog_table_accepts_batch_label_but_never_reports_it_applied(spark):
    spark.sql(
        "CREATE TABLE labelled_positions (satid bigint, `timestamp` int, satname string) USING parquet"
    )
    table = CassandraTable(spark, "spark_catalog.default.labelled_positions", POSITIONS)
    table.upsert(make_serving_rows(spark, (1, "first")), "load")
    assert (read_satellite_names(table), table.has_applied("load")) == (
        [(1, "first")],
        False,
    )
