"""Arithmetic on dates and timezone-naive timestamps (`timestamp_ntz`).

`date_trunc` would convert a naive timestamp through the session time zone and shift it if it falls in a
daylight-saving gap. These expressions return the same result in every time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal with the same wall-clock time."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def date_of(ts_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(ts_col).cast("date")


def truncate_to_second(ts_col: str) -> Column:
    """Truncate a timestamp column to whole seconds."""
    return _truncate_to_day(ts_col) + (F.col(ts_col) - _truncate_to_day(ts_col)).cast(
        "bigint"
    ) * F.expr("INTERVAL 1 SECOND")


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return _truncate_to_day(ts_col) + F.hour(ts_col) * F.expr("INTERVAL 1 HOUR")


def subtract_days(ts_col: str, days_col: str) -> Column:
    """Subtract the number of days in `days_col` from a timestamp column, preserving the time of day."""
    return F.col(ts_col) + F.col(days_col) * F.expr("INTERVAL -1 DAY")


def to_epoch_day(date_col: str) -> Column:
    """Convert a date or timestamp column to days since the Unix epoch, or 0 if null."""
    return F.coalesce(F.unix_date(date_of(date_col)), F.lit(0))


def to_year_month(date_col: str) -> Column:
    """Convert a date or timestamp column to a yyyyMM integer such as 202503, or 0 if null."""
    return F.coalesce(
        F.year(date_of(date_col)) * 100 + F.month(date_of(date_col)), F.lit(0)
    )


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or null (not a descending array) if `end` is earlier."""
    return F.when(start <= end, F.sequence(start, end))


def _truncate_to_day(ts_col: str) -> Column:
    return date_of(ts_col).cast("timestamp_ntz")
