"""UTC date and timestamp helpers.

Spark's date functions depend on the session time zone. These use epoch time instead, so a
snapshot gets the same date in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    pmod,
    struct,
    timestamp_add,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

from quotelake.functions.common import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000

# Timestamp formats used in folder names, file names and CSV fields.
FILE_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
RUN_DATE_FORMAT = "yyyyMMdd"
RUN_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def utc_date_sql(instant: str) -> str:
    """Build SQL for the UTC date of a timestamp column."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({instant}) / 86400) AS INT))"


def utc_date(instant: str = "ingestion_timestamp") -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(utc_date_sql(instant))


def period_start(instant: ColumnOrName, hours: int) -> Column:
    """Truncate a timestamp to the start of its UTC period of length `hours`."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(hours * MICROS_PER_HOUR)))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def subtract_hours(instant: ColumnOrName, hours: Column | int) -> Column:
    """Subtract exactly `hours` from a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) - lit(MICROS_PER_HOUR) * hours)


def wall_clock(instant: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in `zone`, as a TIMESTAMP_NTZ."""
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return (
        utc_ntz if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_ntz)
    )


def format_utc(instant: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses `to_csv` because `date_format` takes no time zone."""
    value = as_column(instant)
    formatted = to_csv(struct(value), {"timeZone": "UTC", "timestampFormat": pattern})
    return when(value.isNotNull(), formatted)
