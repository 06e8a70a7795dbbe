"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """The timestamp floored to its UTC hour (12:59:59.999999 and 13:00 differ)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference in minutes, to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(_MICROS_PER_MINUTE)


def utc_hour_of_week(ts: Column | str) -> Column:
    """Hour of the UTC week, 0 for Monday 00:00 to 167 for Sunday 23:00 (1970-01-01 was a Thursday)."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    weekday = F.pmod(days + 3, F.lit(7))
    hour = F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24))
    return (weekday * 24 + hour).cast("int")
