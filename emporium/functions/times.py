"""Naive business-time expressions.

Business times carry no zone, so they are ``timestamp_ntz`` throughout and
every result is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_timestamp(col: Column | str) -> Column:
    """Parse to a naive timestamp; unparseable values become null."""
    return _col(col).try_cast("timestamp_ntz")


def strict_timestamp(col: Column | str, name: str) -> Column:
    """Parse to a naive timestamp; a non-null value that does not parse fails the job."""
    col = _col(col)
    parsed = col.try_cast("timestamp_ntz")
    failure = F.raise_error(F.concat(F.lit(f"unparseable timestamp in {name}: "),
                                     col.cast("string")))
    return F.when(col.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``; negative when inverted."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a naive time, as a date."""
    return F.trunc(F.to_date(_col(col)), "month")


def date_key(col: Column | str) -> Column:
    """YYYYMMDD integer of the date part, null for null."""
    day = F.to_date(_col(col))
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
