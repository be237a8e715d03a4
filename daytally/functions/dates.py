"""Calendar helpers.

Report periods are fixed from an explicit report date on the Spark driver (pure
calendar arithmetic on a parameter, no data), then applied to the data as
half-open ranges on the raw timestamp column. A range on the raw column reaches
the Parquet scan as a pushed filter; wrapping the column in ``trunc`` would not.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a month start by whole months."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def days_in_month(day: dt.date) -> int:
    return calendar.monthrange(day.year, day.month)[1]


def month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last calendar day of the month holding ``day``."""
    first = month_start(day)
    return first, first.replace(day=days_in_month(first))


def ntz(day: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal: midnight of a date, or an exact local time.

    Casting a date literal keeps the value zone-free, so the comparison folds to
    a constant that the Parquet reader can push down.
    """
    if isinstance(day, dt.datetime):
        return F.lit(day.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(day).cast("timestamp_ntz")


def in_days(ts: Column | str, first: dt.date, last: dt.date) -> Column:
    """Rows whose timestamp falls on a calendar day from ``first`` to ``last``.

    Written as ``first <= ts < last + 1 day`` so that the time of day never
    matters and NULL timestamps never match.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ntz(first)) & (ts < ntz(last + dt.timedelta(days=1)))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp, whatever the time of day."""
    return F.to_date(ts)


def as_midnight(day: Column | str) -> Column:
    """A date as a ``timestamp_ntz`` at midnight, the layout of the daily tables."""
    day = F.col(day) if isinstance(day, str) else day
    return day.cast("timestamp_ntz")


def day_range(first: dt.date, last: dt.date) -> Column:
    """Array of every date from ``first`` to ``last``; explode it for a spine."""
    if last < first:
        raise ValueError(f"empty day range {first} .. {last}")
    return F.sequence(F.lit(first), F.lit(last))
