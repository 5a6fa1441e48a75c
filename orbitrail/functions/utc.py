"""Conversions between epoch seconds and UTC calendar time.

All conversions use arithmetic on timezone-naive values, so neither the session nor the system time
zone can shift a row to a different hour or day.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitrail.functions import ColumnOrName, as_column

HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_S = 1_000_000

# Incoming records are processed in epoch-aligned batches of this duration.
BATCH_S = 30


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _decimal_epoch_seconds(moment: ColumnOrName) -> Column:
    return (as_column(moment) - _epoch()).cast("decimal(18,6)")


def period_number(epoch_s: ColumnOrName, period_s: int) -> Column:
    """Return the index of the epoch-aligned ``period_s``-second period containing ``epoch_s``; negative before 1970."""
    return F.floor(as_column(epoch_s) / period_s)


def day_number(epoch_s: ColumnOrName) -> Column:
    """Convert epoch seconds to whole UTC days since 1970-01-01."""
    return period_number(epoch_s, DAY_S).cast("int")


def date_to_day_number(day: date) -> int:
    """Convert a Python date to its :func:`day_number`."""
    return (day - date(1970, 1, 1)).days


def utc_date(epoch_s: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(day_number(epoch_s))


def utc_datetime(epoch_s: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return _epoch() + as_column(epoch_s).cast("long").cast("interval second")


def period_start(epoch_s: ColumnOrName, period_s: int) -> Column:
    """Return the UTC start of the epoch-aligned ``period_s``-second period containing ``epoch_s``."""
    return utc_datetime(period_number(epoch_s, period_s) * period_s)


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Convert a UTC timestamp to whole epoch seconds, rounding down."""
    return F.floor(_decimal_epoch_seconds(moment)).cast("long")


def epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch microseconds without losing precision."""
    return (_decimal_epoch_seconds(moment) * MICROS_PER_S).cast("long")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC timestamp."""
    return _epoch() + (as_column(micros).cast("decimal(19,0)") / MICROS_PER_S).cast(
        "interval second"
    )


def add_seconds(moment: ColumnOrName, seconds: int) -> Column:
    """Add a fixed number of seconds to a UTC timestamp."""
    return as_column(moment) + F.lit(seconds).cast("interval second")


@cache
def batch_start() -> Column:
    """Return the start of the 30-second batch containing the row's ``arrived_at``."""
    return period_start(epoch_seconds("arrived_at"), BATCH_S)


@cache
def calendar_columns() -> tuple[Column, ...]:
    """Derive the ``datetime``, ``year``, ``month``, ``day`` and ``hour`` columns from ``timestamp``."""
    datetime_col = utc_datetime("timestamp")
    date_col = utc_date("timestamp")
    return (
        datetime_col.alias("datetime"),
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day"),
        F.hour(datetime_col).alias("hour"),
    )
