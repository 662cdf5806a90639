"""Timestamp and UTC date expressions. All use epoch seconds, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_seconds,
    weekday,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column

HOUR = 3600
DAY = 86400
DAYS_PER_WEEK = 7

# Time zone of the monitored area.
LOCAL_ZONE = "America/Toronto"

# Timestamp formats for chart labels, file names and report creation times.
SERIES_LABEL_FORMAT = "dd/MM HH:mm"
FILE_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
REPORT_TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm"

# Inclusive range of epoch seconds covering the years 1 to 9999.
CALENDAR_RANGE = (-62135596800, 253402300799)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside ``CALENDAR_RANGE``."""
    return when(as_column(seconds).between(*CALENDAR_RANGE), timestamp_seconds(seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def snapshot_date() -> Column:
    """Return the UTC date of ``snapshot_ts``, used as the partition column."""
    return utc_date("snapshot_ts").alias("snapshot_date")


def first_and_last_seen() -> list[Column]:
    """Return aggregates for the earliest and latest ``snapshot_ts``."""
    return [
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    ]


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def local_weekday(timestamp: ColumnOrName, time_zone: str = LOCAL_ZONE) -> Column:
    """Return the ISO weekday in ``time_zone``, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(from_utc_timestamp(timestamp, time_zone))) + 1


def local_hour(timestamp: ColumnOrName, time_zone: str = LOCAL_ZONE) -> Column:
    return pmod(
        period_number(from_utc_timestamp(timestamp, time_zone), HOUR), lit(24)
    ).cast("int")


def format_utc_timestamp(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses the CSV formatter because ``date_format`` has no time zone argument."""
    formatted = to_csv(
        struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    )
    return when(as_column(timestamp).isNotNull(), formatted)
