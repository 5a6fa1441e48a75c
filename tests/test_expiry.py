"""Tests for expiring rows from the serving table into the archive."""

from datetime import datetime

import pytest

from orbitrail.plans.serving.expiry import expire_positions
from orbitrail.schemas import ARCHIVE, POSITIONS
from orbitrail.sources.archive import HourlyArchive
from orbitrail.sources.keyed_table import ParquetTable
from tests.rows import (
    DAY,
    NEW_YEAR,
    archived,
    read_parquet_bytes,
    fix,
    make_df,
    moment,
    collect_sorted_rows,
)

CUTOFF = datetime(2025, 1, 1, 12)
NOON = NEW_YEAR + DAY // 2

SERVING_ROWS = [
    fix(1, NEW_YEAR - DAY),
    fix(1, NOON - 1, speed_km_s=7.5, datetime=moment(0)),
    fix(1, NOON),
    fix(2, -5),
]

# The first serving row's key is archived twice, with different values and in the wrong partition.
ARCHIVED_ROWS = [{**archived(fix(1, NEW_YEAR - DAY, 9.0)), "year": 2030}] * 2


@pytest.fixture
def stores(spark, tmp_path):
    table = ParquetTable.holding(
        make_df(spark, POSITIONS.schema, SERVING_ROWS), f"{tmp_path}/table", POSITIONS
    )
    return table, HourlyArchive.holding(
        make_df(spark, ARCHIVE, ARCHIVED_ROWS), f"{tmp_path}/archive"
    )


def assert_expired(table, archive):
    assert collect_sorted_rows(table.read(), "satid", "timestamp") == [(1, NOON)]
    assert collect_sorted_rows(
        archive.read(), "timestamp", "datetime", "year", "hour", "speed_km_s"
    ) == [
        (-5, moment(-5), 1969, 23, None),
        *[(NEW_YEAR - DAY, moment(NEW_YEAR - DAY), 2030, 0, None)] * 2,
        (NOON - 1, moment(NOON - 1), 2025, 11, 7.5),
    ]


def test_expiry_archives_missing_rows_reclaims_storage_and_is_idempotent(
    spark, stores, tmp_path
):
    archived_files = read_parquet_bytes(tmp_path / "archive")
    result = expire_positions(*stores, CUTOFF)
    assert collect_sorted_rows(result.keys, "timestamp", "rescued") == [
        (-5, True),
        (NEW_YEAR - DAY, False),
        (NOON - 1, True),
    ]
    assert_expired(*stores)
    assert archived_files.items() < read_parquet_bytes(tmp_path / "archive").items()
    assert result.unused_folders == []
    assert (
        spark.read.parquet(*map(str, read_parquet_bytes(tmp_path / "table"))).count()
        == 1
    )

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert expire_positions(*stores, CUTOFF).keys.isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_retry_after_failure_between_writes_does_not_lose_or_duplicate_rows(
    spark, stores, tmp_path
):
    class FailingTable(ParquetTable):
        def replace_days(self, days, df):
            raise OSError("made-up failure between the two writes")

    table, archive = stores
    with pytest.raises(OSError, match="between the two writes"):
        expire_positions(
            FailingTable(spark, table.folder.path, POSITIONS), archive, CUTOFF
        )
    assert table.read().count() == len(SERVING_ROWS)

    table_files = read_parquet_bytes(tmp_path / "table")
    result = expire_positions(
        ParquetTable(spark, table.folder.path, POSITIONS), archive, CUTOFF
    )
    assert_expired(table, archive)
    assert {folder.removeprefix("file:") for folder in result.unused_folders} == {
        str(f.parent) for f in table_files
    }
    assert table_files.items() < read_parquet_bytes(tmp_path / "table").items()
