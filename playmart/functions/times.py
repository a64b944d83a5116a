"""Helpers for UTC wall-clock timestamps of type ``timestamp_ntz``.

Nothing here depends on the session time zone. Spark's ``date_trunc`` and ``timestampdiff``
do, and would shift any timestamp that falls into that zone's daylight-saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of the first and last instant of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

EPOCH = datetime(1970, 1, 1)


def time_literal(moment: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def from_epoch_millis(millis: Column) -> Column:
    """Convert integer epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(in_range, F.timestamp_add("MILLISECOND", millis, time_literal(EPOCH)))


def year_bounds_millis(year: int) -> tuple[int, int]:
    """Return a year's inclusive bounds in epoch milliseconds, for predicate pushdown on raw timestamps."""
    start = datetime(year, 1, 1)
    end = datetime(year, 12, 31, 23, 59, 59, 999_000)
    return (start - EPOCH) // timedelta(milliseconds=1), (end - EPOCH) // timedelta(
        milliseconds=1
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, for buckets of width ``seconds``."""
    return F.floor((timestamp - time_literal(datetime.min)).cast("bigint") / seconds)


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month, calendar year and weekday (Monday is 0)."""
    day = timestamp.cast("date")
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.weekday(day),
    }
