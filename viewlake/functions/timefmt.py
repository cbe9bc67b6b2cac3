"""UTC time arithmetic that does not depend on the session time zone.

All bucketing goes through epoch microseconds so that minute, hour and day
boundaries are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# RFC 3339 date-time as the producer writes it: 'T' separator, optional 1 to 9
# fractional digits, and either 'Z' or a numeric offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rfc3339(text: Column | str) -> Column:
    """Timestamp of an RFC 3339 string in UTC, truncated to microseconds; null when not RFC 3339."""
    t = _col(text)
    return F.when(t.rlike(RFC3339_PATTERN), t.try_cast("timestamp"))


def floor_micros(ts: Column | str, unit_micros: int) -> Column:
    """Start of the UTC bucket of ``unit_micros`` that holds ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def minute_start(ts: Column | str) -> Column:
    return floor_micros(ts, MICROS_PER_MINUTE)


def hour_start(ts: Column | str) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def day_start(ts: Column | str) -> Column:
    return floor_micros(ts, MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_start(d: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86400))


def month_key(d: Column | str) -> Column:
    """``year * 100 + month`` of a date."""
    c = _col(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def utc_month_key(ts: Column | str) -> Column:
    """``year * 100 + month`` of a timestamp's UTC date."""
    return month_key(utc_date(ts))


def truncate_millis(ts: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds (towards the past)."""
    return floor_micros(ts, 1000)


def ts_literal(value: str | _dt.datetime) -> Column:
    """A UTC timestamp literal from ISO text or an aware/naive-UTC datetime."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def to_micros(value: str | _dt.datetime) -> int:
    """Epoch microseconds of a UTC timestamp given as ISO text or datetime."""
    if isinstance(value, str):
        text = value.replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def duration_micros(value: str | int | float | _dt.timedelta) -> int:
    """Microseconds of a duration: a timedelta, seconds as a number, or text like '5 minutes'."""
    if isinstance(value, _dt.timedelta):
        return int(value.total_seconds() * 1_000_000)
    if isinstance(value, (int, float)):
        return int(value * 1_000_000)
    amount, unit = value.split()
    unit = unit.rstrip("s").lower()
    scale = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(amount) * scale)
