"""Timestamp arithmetic in UTC microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(dt: datetime | None) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be UTC, and ``None`` returns the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp literal, or the current query or micro-batch timestamp if it is ``None``."""
    return F.current_timestamp() if dt is None else F.lit(as_utc(dt))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to_period(timestamp: Column | str, period_micros: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of length ``period_micros``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return ``timestamp`` as whole hours since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / (HOUR // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC, truncated to seconds, e.g. ``2024-03-11 09:05:07``."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(DAY // SECOND))
    time_of_day = F.format_string(
        " %02d:%02d:%02d",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    return F.concat(utc_date(timestamp).cast("string"), time_of_day)
