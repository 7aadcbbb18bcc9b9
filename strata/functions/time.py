"""UTC calendar fields computed from epoch microseconds.

The results do not depend on the session time zone, so a job gives the same
dates and hours wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400_000_000
_HOUR = 3_600_000_000


def _floor_div(x: Column, d: int) -> Column:
    return (x - F.pmod(x, F.lit(d))) / F.lit(d)


def _micros(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(_floor_div(_micros(c), _DAY).cast("int"))


def utc_hour(c) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    m = _micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(_HOUR)))


def utc_hour_of_day(c) -> Column:
    """Hour of day, 0-23, in UTC."""
    return F.pmod(_floor_div(_micros(c), _HOUR).cast("bigint"), F.lit(24)).cast("int")


def utc_month(c) -> Column:
    """First day of the UTC month."""
    return F.trunc(utc_date(c), "month")


def minutes_between(start, end) -> Column:
    """(end - start) in minutes with fractions; NULL when either is NULL."""
    return (_micros(end) - _micros(start)) / F.lit(60_000_000.0)


def hours_between(start, end) -> Column:
    """(end - start) in hours with fractions; NULL when either is NULL."""
    return (_micros(end) - _micros(start)) / F.lit(float(_HOUR))
