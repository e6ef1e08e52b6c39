"""Unit conversions of the collection's encodings, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def interval_seconds(c: Column | str) -> Column:
    """Interval encoding to seconds: a negative value counts seconds, any other value days.

    Computed in 64 bits, so intervals beyond 24,855 days do not overflow. NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("long")
    return F.when(c < 0, -c).otherwise(c * F.lit(SECONDS_PER_DAY))


def reps_left(c: Column | str) -> Column:
    """Learning steps left, encoded as a*1000+b, reduced to b in 0..999 (never negative)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(c.cast("int"), F.lit(1000)).cast("int")


def review_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant, keeping the milliseconds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(c.cast("long"))


def answer_seconds(c: Column | str) -> Column:
    """Answer time in milliseconds to exact seconds with three decimal places."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(19,0)") / F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,3)")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_millis(ms: Column | str) -> Column:
    """Calendar UTC date of an epoch-millisecond value."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_date_of_seconds(s: Column | str) -> Column:
    """Calendar UTC date of an epoch-second value."""
    s = F.col(s) if isinstance(s, str) else s
    return F.date_from_unix_date(F.floor(s / F.lit(86_400)).cast("int"))
