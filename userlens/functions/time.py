"""UTC calendar arithmetic on timestamp columns.

All expressions work on microseconds since the epoch, so they give UTC
dates, hours and weeks whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of an ISO date or date-time read as UTC."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date or date-time in UTC."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def utc_truncate(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC period of ``seconds`` length holding the timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros((F.floor(micros / F.lit(step)) * F.lit(step)).cast("long"))


def period_index(ts: Column | str, seconds: int) -> Column:
    """Index of the UTC period of ``seconds`` length holding the timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(micros / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week of a date (1970-01-01 was a Thursday)."""
    days = F.unix_date(F.col(day) if isinstance(day, str) else day)
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    a = F.unix_micros(F.col(later) if isinstance(later, str) else later)
    b = F.unix_micros(F.col(earlier) if isinstance(earlier, str) else earlier)
    return (a - b).cast("double") / F.lit(float(MICROS_PER_SECOND))
