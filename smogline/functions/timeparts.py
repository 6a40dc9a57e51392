"""Time helpers. All bucketing is in UTC; local time is only for display."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants the feed and the archive may carry: date, space or T, time with
# optional seconds and fraction, then Z or an offset with or without colon and minutes.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(?::(\d{2})([.,]\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)$"


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant with an offset or Z; anything else is null.

    Impossible calendar dates (``2025-02-30``) are null too. Fractions are cut
    to microseconds.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i)

    seconds = F.when(part(3) == "", F.lit("00")).otherwise(part(3))
    fraction = F.rpad(F.substring(part(4), 2, 6), 6, "0")
    offset = F.when(part(5) == "Z", F.lit("+0000")).otherwise(F.rpad(F.replace(part(5), F.lit(":"), F.lit("")), 5, "0"))
    norm = F.concat(part(1), F.lit(" "), part(2), F.lit(":"), seconds, F.lit("."), fraction, offset)
    parsed = F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSxx"))
    # A cast reads the usual spellings much faster; unlike the pattern it knows a year 0.
    usual = F.when(~text.startswith("0000"), text.try_cast("timestamp"))
    return F.when(text.rlike(ISO_INSTANT), F.coalesce(usual, parsed))


def local_wall_clock(ts: Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, as a timestamp without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def as_timestamp(value) -> dt.datetime:
    """Accept a datetime, date or ISO text and return a UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant; null when there is no instant (an empty table's reference time)."""
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.lit(as_timestamp(value)).cast("timestamp")


def midnight_days_before(as_of, days: int) -> dt.datetime | None:
    """Midnight UTC of ``date(as_of) − days``; None without a reference time."""
    if as_of is None:
        return None
    t = as_timestamp(as_of)
    d = t.date() - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a date column as a timestamp."""
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
