"""Date and time buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; negative when end is earlier, null if either is."""
    return F.datediff(_col(end), _col(start))


def month_bucket(d: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``; null for a null date."""
    return F.date_format(_col(d), "yyyy-MM")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed milliseconds from ``start`` to ``end`` as a double, to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1000.0)
