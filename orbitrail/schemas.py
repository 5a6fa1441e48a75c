"""Declared schemas of the messages and tables that the jobs read and write.

Angles are in degrees, altitudes in km above the mean Earth sphere and speeds in km/s. ``timestamp`` and
``*_ts`` columns are epoch seconds; ``timestamp_ntz`` columns hold UTC.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DATETIME = TimestampNTZType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class TableDefinition:
    """The schema and primary key columns of a table."""

    schema: StructType
    key: tuple[str, ...]


COORDINATE_FIELDS = {
    "satlatitude": DOUBLE,
    "satlongitude": DOUBLE,
    "sataltitude": DOUBLE,
}
COORDINATE_COLUMNS = list(COORDINATE_FIELDS)

INFO = struct_of(satname=STRING, satid=BIGINT, transactionscount=INT)
POSITION = struct_of(
    **COORDINATE_FIELDS,
    azimuth=DOUBLE,
    elevation=DOUBLE,
    ra=DOUBLE,
    dec=DOUBLE,
    timestamp=INT,
    eclipsed=BOOLEAN,
)

# The observer-independent fields of a position; only these are stored.
FIX_FIELDS = {**COORDINATE_FIELDS, "timestamp": INT, "eclipsed": BOOLEAN}
FIX = struct_of(**FIX_FIELDS)

OBSERVERS = struct_of(
    observer_id=BIGINT,
    site_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude_m=DOUBLE,
)
SITE_REGISTER = struct_of(
    observer_id=BIGINT, latitude=DOUBLE, longitude=DOUBLE, altitude_m=DOUBLE
)
POLLS = struct_of(
    poll_id=BIGINT,
    poller_id=BIGINT,
    observer_id=BIGINT,
    satid=BIGINT,
    polled_at=DATETIME,
    seconds_asked=INT,
    http_status=INT,
    error_text=STRING,
    info=INFO,
    positions=ArrayType(POSITION),
)
MESSAGES = struct_of(
    message_id=BIGINT,
    topic_partition=INT,
    msg_offset=BIGINT,
    arrived_at=DATETIME,
    value=BinaryType(),
)
FEED = struct_of(
    fix_id=BIGINT, arrived_at=DATETIME, satname=STRING, satid=BIGINT, **FIX_FIELDS
)
MANEUVER_LABELS = struct_of(
    label_id=BIGINT, satid=BIGINT, start_ts=INT, end_ts=INT, maneuvered=BOOLEAN
)

PARTITION_COLUMNS = ["year", "month", "day", "hour"]
ARCHIVE = struct_of(
    satname=STRING,
    satid=BIGINT,
    **FIX_FIELDS,
    speed_km_s=DOUBLE,
    datetime=DATETIME,
    **dict.fromkeys(PARTITION_COLUMNS, INT),
)

LEGACY_POSITIONS = TableDefinition(
    struct_of(
        satid=BIGINT,
        timestamp=INT,
        satname=STRING,
        datetime=DATETIME,
        **COORDINATE_FIELDS,
    ),
    key=("satid", "timestamp"),
)
POSITIONS = TableDefinition(
    StructType(
        [*LEGACY_POSITIONS.schema, *struct_of(eclipsed=BOOLEAN, speed_km_s=DOUBLE)]
    ),
    key=("satid", "timestamp"),
)

STATS_FIELDS = {
    "avg_speed": DOUBLE,
    "max_altitude": DOUBLE,
    "min_altitude": DOUBLE,
    "total_records": BIGINT,
}
DAILY_STATS = TableDefinition(
    struct_of(satid=BIGINT, satname=STRING, day=DATE, **STATS_FIELDS),
    key=("satid", "day"),
)
