"""Helpers for `timestamp_ntz` columns that are independent of the session time zone.

Spark's `date_format`, `date_trunc` and `timestamp_diff` first convert to the session time zone,
which shifts a timestamp by an hour if it falls in a DST gap. This module avoids those functions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    element_at,
    hour,
    lit,
    lpad,
    make_dt_interval,
    minute,
    second,
    split,
    substring_index,
)

_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"


def timestamp_literal(iso_time: str) -> Column:
    """Create a `timestamp_ntz` literal from a string such as `2025-03-22` or `2025-03-22T14:05`."""
    parsed = datetime.fromisoformat(iso_time)
    if parsed.tzinfo is not None:
        raise ValueError(f"Logged times have no time zone, but {iso_time!r} names one.")
    return lit(parsed.isoformat()).cast("timestamp_ntz")


def iso_text(ts: Column) -> Column:
    """Format a timestamp as `2025-03-03 14:05:09`."""
    return substring_index(ts.cast("string"), ".", 1)


def clock_text(ts: Column) -> Column:
    """Format the time of day as `14:05:09`."""
    return substring_index(iso_text(ts), " ", -1)


def audit_text(ts: Column) -> Column:
    """Format a timestamp as `03/MAR/2025 14:05:09`."""
    day = lpad(dayofmonth(ts).cast("string"), 2, "0")
    month = element_at(split(lit(_MONTHS), " "), F.month(ts))
    year = lpad(F.year(ts).cast("string"), 4, "0")
    return concat(day, lit("/"), month, lit("/"), year, lit(" "), clock_text(ts))


def whole_seconds(ts: Column) -> Column:
    """Truncate a timestamp to the second."""
    return _at_time_of_day(ts, hours=hour(ts), mins=minute(ts), secs=second(ts))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _at_time_of_day(ts, hours=hour(ts))


def _at_time_of_day(ts: Column, **time_parts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(**time_parts)


def is_outside_hours(ts: Column, start_hour: int, end_hour: int) -> Column:
    """Check whether the hour of day is outside the range [`start_hour`, `end_hour`)."""
    return (hour(ts) < start_hour) | (hour(ts) >= end_hour)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds, including the fractional part."""
    return (end - start).cast("decimal(20,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed minutes, rounded half up to two decimal places."""
    return (seconds_between(start, end) / 60).cast("decimal(18,2)")


def time_bucket_index(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return call_function(
        "div",
        ts - timestamp_literal("0001-01-01"),
        lit(timedelta(seconds=bucket_seconds)),
    )
