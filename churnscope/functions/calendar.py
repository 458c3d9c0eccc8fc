"""Calendar attributes of epoch-millisecond event times, always in UTC.

Dates and hours are computed from the millisecond value itself (days since
the epoch, milliseconds into the day), so results never depend on the
session time zone. Weekday names come from the ``DateType`` value, which
has no time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds."""
    return F.timestamp_seconds(F.floor(ts_ms / 1000))


def event_timestamp(ts_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(ts_ms)


def utc_date(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(ts_ms / _MS_PER_DAY).cast("int"))


def utc_hour(ts_ms: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(ts_ms, F.lit(_MS_PER_DAY)) / _MS_PER_HOUR).cast("int")


def utc_hour_start(ts_ms: Column) -> Column:
    """Start of the UTC hour holding the time, as a timestamp."""
    return F.timestamp_millis(ts_ms - F.pmod(ts_ms, F.lit(_MS_PER_HOUR)))


def week_start(date: Column) -> Column:
    """Monday of the week that a date lies in."""
    return F.date_sub(date, F.weekday(date))


def weekday_sunday0(date: Column) -> Column:
    """Day of week of a date with Sunday 0 to Saturday 6."""
    return F.dayofweek(date) - 1


def weekday_monday1(date: Column) -> Column:
    """Day of week of a date with Monday 1 to Sunday 7 (a sort key for names)."""
    return F.weekday(date) + 1


def weekday_name(date: Column) -> Column:
    """English weekday name of a date, such as 'Monday'."""
    return F.date_format(date, "EEEE")


def year_month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def iso_date(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")
