"""Idempotent jobs that create, migrate, restore and reconcile the keyed serving tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.utc import utc_date, utc_datetime
from orbitrail.operators.figures import is_servable, nulls_last
from orbitrail.operators.points import with_neighbours
from orbitrail.operators.speed import speed_since_previous
from orbitrail.schemas import (
    DAILY_STATS,
    LEGACY_POSITIONS,
    COORDINATE_COLUMNS,
    POSITIONS,
)
from orbitrail.sources.capture import read_table
from orbitrail.sources.keyed_table import ParquetTable, ServingTable
from orbitrail.sources.parquet import writer_for
from orbitrail.sources.workspace import checkpointed, new_workspace

log = logging.getLogger(__name__)

KEY = list(POSITIONS.key)

# Value columns of a served position, in tie-break order for archived rows with the same key.
SERVED_VALUES = ["speed_km_s", *COORDINATE_COLUMNS, "eclipsed", "satname"]


class SetupReport(NamedTuple):
    """Whether the table was created, and which columns were added if it already existed."""

    created: bool
    added_columns: list[str]


class MigrationReport(NamedTuple):
    """Legacy row counts by outcome. Rows without a speed are excluded from ``key_existed``."""

    added: int
    without_speed: int
    key_existed: int


def ensure_table(table: ServingTable) -> SetupReport:
    """Create the table if it does not exist, otherwise add any missing columns from its definition.

    Column names are compared case-insensitively. Existing columns and rows are never modified.
    """
    if not table.exists():
        table.create()
        return SetupReport(created=True, added_columns=[])
    existing_names = {name.lower() for name in table.stored_schema().names}
    missing_fields = [
        field
        for field in table.definition.schema
        if field.name.lower() not in existing_names
    ]
    if missing_fields:
        table.add_columns(missing_fields)
        log.info("added columns %s", ", ".join(field.name for field in missing_fields))
    return SetupReport(
        created=False, added_columns=[field.name for field in missing_fields]
    )


def select_servable_rows(archive: DataFrame) -> DataFrame:
    """Deduplicate the archived rows that have a speed, keeping the first per key in ``SERVED_VALUES`` order."""
    return (
        archive.where(is_servable())
        .groupBy("timestamp", "satid")
        .agg(F.min(nulls_last(*SERVED_VALUES)).alias("least"))
        .select(*KEY, "least.*", utc_datetime("timestamp").alias("datetime"))
        .select(POSITIONS.schema.names)
    )


def migrate_legacy_rows(legacy: DataFrame, table: ServingTable) -> MigrationReport:
    """Compute speeds for legacy rows and insert those with a non-null speed. Existing keys are never overwritten."""
    has_speed = F.col("speed_km_s").isNotNull()
    key_exists = F.col("stored").isNotNull()
    speed = speed_since_previous()
    candidates = checkpointed(
        with_neighbours(legacy)
        .select(
            *legacy.columns,
            F.lit(None).cast("boolean").alias("eclipsed"),
            speed.alias("speed_km_s"),
        )
        .join(table.read().select(*KEY, F.lit(True).alias("stored")), KEY, "left")
    )
    counts = (
        F.count_if(condition)
        for condition in (has_speed & ~key_exists, ~has_speed, has_speed & key_exists)
    )
    report = MigrationReport(*candidates.agg(*counts).first())
    if report.added:
        table.upsert(candidates.where(has_speed & ~key_exists).drop("stored"))
    log.info("migrated %d legacy rows; %d had no speed and %d an existing key", *report)
    return report


def reconcile(archive: DataFrame, served: DataFrame) -> DataFrame:
    """Count the archive-only, serving-only, equal and differing keys per satellite and day.

    A key is equal if any archived row with a speed matches the served row in every value column. Both sides
    are unioned and grouped rather than joined, so partial aggregation removes duplicates before the shuffle.
    """

    def tag_source(df: DataFrame, is_archive: bool) -> DataFrame:
        flags = {"archived": F.lit(is_archive), "served": F.lit(not is_archive)}
        return df.select(*KEY, *SERVED_VALUES).withColumns(flags)

    in_archive = F.col("archived")
    in_table = F.col("served")
    is_equal = F.col("equal")
    source_flags = [
        F.bool_or(in_archive).alias("archived"),
        F.bool_or(in_table).alias("served"),
    ]
    return (
        tag_source(archive.where(is_servable()), True)
        .unionByName(tag_source(served, False))
        .groupBy(*KEY, *SERVED_VALUES)
        .agg(*source_flags)
        .groupBy(*KEY)
        .agg(*source_flags, F.bool_or(in_archive & in_table).alias("equal"))
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(
            F.count_if(~in_table).alias("archive_only"),
            F.count_if(~in_archive).alias("serving_only"),
            F.count_if(is_equal).alias("equal_keys"),
            F.count_if(in_archive & in_table & ~is_equal).alias("differing_keys"),
        )
    )


def summarize_serving_folder(spark: SparkSession, path: str) -> DataFrame:
    """Summarize a folder of serving files with mixed schema versions, per satellite and day.

    The files are read with the current schema, so columns missing from older files are null and
    no Parquet footers have to be read for schema merging.
    """
    return (
        spark.read.schema(POSITIONS.schema)
        .parquet(path)
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("timestamp").alias("distinct_seconds"),
            F.count("speed_km_s").alias("speed_rows"),
            F.avg("speed_km_s").alias("avg_speed"),
            F.count_if("eclipsed").alias("eclipsed_rows"),
            F.count_if(F.col("eclipsed").isNull()).alias("eclipse_unknown_rows"),
        )
    )


def copy_served_positions(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Copy the served positions from ``data_dir`` into a table in a new workspace."""
    served = read_table(spark, data_dir, "served_positions")
    return ParquetTable.holding(served, new_workspace(spark, "positions"), POSITIONS)


def _with_key_flag(df: DataFrame, other: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key exists in ``other``."""
    return df.join(other.select(*KEY, F.lit(True).alias(flag_col)), KEY, "left").fillna(
        {flag_col: False}
    )


def serving_schema_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run serving table setup twice on a copy of the legacy positions, and return the upgraded positions table."""
    workspace = new_workspace(spark, "serving")
    legacy = read_table(spark, data_dir, "legacy_positions")
    ParquetTable.holding(legacy, f"{workspace}/positions", LEGACY_POSITIONS)
    positions = ParquetTable(spark, f"{workspace}/positions", POSITIONS)
    statistics = ParquetTable(spark, f"{workspace}/daily_stats", DAILY_STATS)
    for _ in range(2):
        ensure_table(positions)
        ensure_table(statistics)
    return positions.read()


def serving_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a copy of the serving table from the archive, and return its rows with each key's upsert outcome."""
    table = copy_served_positions(spark, data_dir)
    before = table.read()
    restored = table.upsert(
        select_servable_rows(read_table(spark, data_dir, "position_archive"))
    )
    # Every key in the table either already existed or was just restored, so the inner join drops no rows.
    keys = before.select(*KEY, F.lit(False).alias("restored")).union(
        restored.select(*KEY, F.lit(True))
    )
    outcome = (
        F.when(~F.bool_or("restored"), "kept")
        .when(F.bool_and("restored"), "inserted")
        .otherwise("replaced")
    )
    return table.read().join(keys.groupBy(*KEY).agg(outcome.alias("outcome")), KEY)


def legacy_positions_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy positions into a copy of the serving table, and flag the migrated rows."""
    table = copy_served_positions(spark, data_dir)
    before = table.read()
    migrate_legacy_rows(read_table(spark, data_dir, "legacy_positions"), table)
    flagged = _with_key_flag(table.read(), before, "existed")
    return flagged.select(*before.columns, (~F.col("existed")).alias("migrated"))


def serving_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table with the archive. They can diverge because the dual write is not atomic."""
    archive = read_table(spark, data_dir, "position_archive")
    return reconcile(archive, read_table(spark, data_dir, "served_positions"))


def mixed_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy and current positions to one folder, each with its own schema, and summarize it."""
    folder = new_workspace(spark, "mixed-positions")
    for name in ("legacy_positions", "served_positions"):
        writer_for(read_table(spark, data_dir, name)).parquet(folder, mode="append")
    return summarize_serving_folder(spark, folder)
