"""Helpers for timezone-naive timestamps, intervals and calendar arithmetic."""

import calendar
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.functions.columns import ColumnOrName, as_column


def as_datetime(moment: date) -> datetime:
    """Convert a date or datetime to a naive UTC datetime; dates map to midnight."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time())
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current UTC time. Used only to timestamp reports and registrations, never in computed values."""
    return as_datetime(datetime.now(UTC))


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return day.replace(
        year=year,
        month=month + 1,
        day=min(day.day, calendar.monthrange(year, month + 1)[1]),
    )


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` to the month of `end`, inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [add_months(start.replace(day=1), offset) for offset in range(num_months)]


def timestamp_literal(moment: date) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret the value in the system time zone."""
    return F.expr(_timestamp_sql(moment))


def is_in_timestamps(timestamp: str, values: Sequence[date]) -> Column:
    """Check whether a timestamp equals any of the given values."""
    return F.expr(
        f"{timestamp} IN ({', '.join(map(_timestamp_sql, values))})"
        if values
        else "false"
    )


def span(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def in_time_range(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp is in [start, end). Compares the column directly to allow predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. `width` must be a whole number of seconds."""
    seconds = (as_column(timestamp) - timestamp_literal(datetime.min)).cast("bigint")
    return F.floor(seconds / int(width.total_seconds()))


def _timestamp_sql(moment: date) -> str:
    return f"TIMESTAMP_NTZ '{as_datetime(moment).isoformat()}'"
