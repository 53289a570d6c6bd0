"""Time arithmetic on local (time-zone free) timestamps.

Visit timestamps are TIMESTAMP_NTZ. Gaps are computed from the calendar
fields (day number, hour, minute, second with fraction), never through a
zoned timestamp, so the session time zone (and its daylight-saving gaps)
never changes a gap between two visits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a local timestamp (time-zone free)."""
    day = F.unix_date(F.to_date(ts)).cast("long")
    clock = (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * MICROS_PER_SECOND
    seconds = (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    return day * MICROS_PER_DAY + clock + seconds


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (bigint)."""
    return epoch_micros(end) - epoch_micros(start)


def year_boundaries(start: Column, end: Column) -> Column:
    """Number of calendar-year boundaries crossed (``year(end) - year(start)``), the age rule."""
    return (F.year(end) - F.year(start)).cast("int")


def ts_literal(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def between_inclusive(ts: Column, lo: str, hi: str) -> Column:
    """``lo <= ts <= hi``; a bare date as ``hi`` means midnight of that day."""
    return (ts >= ts_literal(lo)) & (ts <= ts_literal(hi))
