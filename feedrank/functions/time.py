"""Time expressions that do not depend on the session time zone.

Timestamps are instants.  Dates and hour buckets are derived from epoch microseconds so a job
gives the same UTC answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrank.schema import DAY_MICROS


def micros(col: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(DAY_MICROS)).cast("int"))


def instant_micros(value: str | date | datetime) -> int:
    """Epoch microseconds of a UTC instant given as 'YYYY-MM-DD[ HH:MM:SS]', a date or a datetime."""
    if isinstance(value, str):
        text = value.strip().replace("T", " ").rstrip("Z")
        value = datetime.fromisoformat(text)
    if isinstance(value, datetime):
        dt = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    else:
        dt = datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: str | date | datetime) -> Column:
    """A literal UTC instant as a timestamp column."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def between_instants(col: Column | str, start, end) -> Column:
    """start <= col <= end, both ends inclusive instants."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= instant(start)) & (c <= instant(end))


def creation_date(time_col: Column | str, age_minutes: Column | str) -> Column:
    """UTC date of (time - age minutes); null when the age is null.

    Integer microsecond arithmetic keeps the result exact; an age too large to be a real
    minute count overflows to null instead of failing the job.
    """
    age = F.col(age_minutes) if isinstance(age_minutes, str) else age_minutes
    shifted = F.try_subtract(micros(time_col), F.try_multiply(age, F.lit(60_000_000)))
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY_MICROS)).cast("int"))


def from_yesterday(time_col: Column | str, created: Column) -> Column:
    """The post was created on the calendar day before the impression (false when unknown)."""
    return F.coalesce(F.date_add(created, 1) == utc_date(time_col), F.lit(False))


def hour_start(col: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    m = micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(3_600_000_000)))
