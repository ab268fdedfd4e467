"""Timestamp arithmetic. Days, hours and windows use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, to_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Matches exactly yyyy-MM-dd HH:mm:ss. Invalid calendar dates are rejected by the cast.
_LOCAL_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, or a null timestamp for ``None``."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add an exact duration to a timestamp, unaffected by clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period of length ``unit``."""
    if unit <= timedelta(0):
        raise ValueError(f"a period must be longer than zero, not {unit}")
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(unit)))


def elapsed_units(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Count whole units from ``start`` to ``end``, rounding towards negative infinity."""
    delta = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div", delta - F.pmod(delta, to_micros(unit)), F.lit(to_micros(unit))
    )


def period_index(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Return the index of the timestamp's period of length ``unit``, counted from the epoch."""
    return elapsed_units(timestamp_literal(0), timestamp, unit)


def is_within_ttl(
    written_at: ColumnOrName, now: ColumnOrName, ttl: timedelta
) -> Column:
    """Check whether a value was written less than ``ttl`` before ``now``; false if unwritten."""
    return F.coalesce(shift_timestamp(written_at, ttl) > to_column(now), F.lit(False))


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), 24)


def hourly_partition_values(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's partition values: ``dt`` (yyyy-MM-dd) and ``tim`` (two-digit hour)."""
    return {
        "dt": F.date_from_unix_date(period_index(timestamp, DAY).cast("int")).cast(
            "string"
        ),
        "tim": F.lpad(hour_of_day(timestamp).cast("string"), 2, "0"),
    }


def partition_time(dt: ColumnOrName = "dt", tim: ColumnOrName = "tim") -> Column:
    """Reconstruct an hourly partition's start timestamp from its partition values."""
    return F.concat(dt, F.lit(" "), tim, F.lit(":00:00Z")).cast("timestamp")


def parse_local_timestamp(text: ColumnOrName, time_zone: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string in the given time zone, or return null if invalid."""
    parsed = F.concat(text, F.lit(f" {time_zone}")).try_cast("timestamp")
    return F.when(to_column(text).rlike(_LOCAL_TIMESTAMP_PATTERN), parsed)
