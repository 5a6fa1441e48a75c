"""Helpers for building small test tables and streams. All satellites and positions are synthetic."""

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orbitrail.schemas import FIX, PARTITION_COLUMNS
from orbitrail.sources.capture import TABLES

# 2025-01-01 00:00 UTC: the start of a year, a month, a day and a batch.
NEW_YEAR = 1_735_689_600
DAY = 86_400


def moment(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def fix(
    satid, timestamp, latitude=0.0, longitude=0.0, altitude=400.0, **extra_fields
) -> dict:
    """Build a position row."""
    coordinates = {
        "satlatitude": latitude,
        "satlongitude": longitude,
        "sataltitude": altitude,
    }
    return {"satid": satid, "timestamp": timestamp, **coordinates, **extra_fields}


def make_orbit_position(
    satid, timestamp, altitude=500.0, inclination=53.0, phase=0.0, **extra_fields
) -> dict:
    """Build a circular-orbit position row over a rotating Earth; ``phase`` is degrees past the ascending node at ``NEW_YEAR``."""
    elapsed_s = timestamp - NEW_YEAR
    inclination_rad = math.radians(inclination)
    angle = math.radians(phase) + elapsed_s * math.sqrt(
        398_600.4418 / (6371 + altitude) ** 3
    )
    latitude_rad = math.asin(math.sin(inclination_rad) * math.sin(angle))
    longitude_rad = (
        math.atan2(math.cos(inclination_rad) * math.sin(angle), math.cos(angle))
        - 7.292115e-5 * elapsed_s
    )
    longitude = math.remainder(math.degrees(longitude_rad), 360)
    return fix(
        satid,
        timestamp,
        math.degrees(latitude_rad),
        longitude,
        altitude,
        **extra_fields,
    )


def archived(row: dict) -> dict:
    """Return the position row with the archive's datetime and partition columns added."""
    event_time = None if row["timestamp"] is None else moment(row["timestamp"])
    return {
        **row,
        "datetime": event_time,
        **{
            column: event_time and getattr(event_time, column)
            for column in PARTITION_COLUMNS
        },
    }


def to_ecef(row: dict) -> tuple[float, float, float]:
    """Convert a position row to Earth-centred, Earth-fixed (ECEF) coordinates in km."""
    lat = math.radians(row["satlatitude"])
    lon = math.radians(row["satlongitude"])
    radius = 6371 + row["sataltitude"]
    axis_distance = radius * math.cos(lat)
    return (
        axis_distance * math.cos(lon),
        axis_distance * math.sin(lon),
        radius * math.sin(lat),
    )


def envelope(positions: list[dict]) -> dict:
    """Build the API response envelope for one satellite's position rows."""
    info = {"satname": positions[0].get("satname"), "satid": positions[0]["satid"]}
    return {
        "info": info,
        "positions": [{name: row.get(name) for name in FIX.names} for row in positions],
    }


def make_message(
    message_id: int, arrival_time_s: float, value: dict | str | None, **extra_fields
) -> dict:
    """Build a topic record whose value is the given text or JSON-serialised envelope."""
    text = json.dumps(value) if isinstance(value, dict) else value
    record = {
        "message_id": message_id,
        "topic_partition": 0,
        "msg_offset": message_id,
        **extra_fields,
    }
    return {
        **record,
        "arrived_at": moment(arrival_time_s),
        "value": None if text is None else text.encode(),
    }


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_capture(folder: Path, **tables: list[dict]) -> str:
    """Write a capture with the given rows; the other tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_parquet_bytes(folder: Path | str) -> dict[Path, bytes]:
    """Return the bytes of every Parquet file under a local directory, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    }


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid data so that any job reading them fails."""
    for path in paths:
        # Synthetic test content that is deliberately not valid Parquet.
        path.write_bytes(b"no longer a Parquet file")
