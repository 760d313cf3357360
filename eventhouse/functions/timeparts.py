"""UTC calendar parts of instants, independent of the session time zone.

Spark renders and truncates TIMESTAMP values in the session time zone; these
helpers work from epoch microseconds instead, so a job gives the same days,
hours and months whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_DAY_US)) / _HOUR_US).cast("int")


def utc_month(ts: Column) -> Column:
    """UTC month as `YYYY-MM`."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_weekday(ts: Column) -> Column:
    """ISO day of week in UTC, 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(utc_date(ts)) + 5, F.lit(7)) + 1).cast("int")


def truncate(ts: Column, unit_us: int) -> Column:
    """Start of the UTC-aligned bucket of ``unit_us`` microseconds holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / unit_us) * unit_us)


def utc_minute(ts: Column) -> Column:
    return truncate(ts, _MINUTE_US)


def utc_hour_start(ts: Column) -> Column:
    return truncate(ts, _HOUR_US)


def month_index(month_text: Column) -> Column:
    """Months since year 0 of a `YYYY-MM` text, for month arithmetic."""
    return (F.substring(month_text, 1, 4).cast("int") * 12
            + F.substring(month_text, 6, 2).cast("int") - 1)
