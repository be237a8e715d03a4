"""Reference SQL for the reports, runnable in DuckDB over the same tables.

Each ``<name>.sql`` file beside this module states what report ``name``
returns in plain SQL, written the long way (calendar join, then aggregate).
Tests run it next to the Spark job and compare the rows. Parameters are
``$name`` placeholders filled from the report date or year.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template

from daytally.functions.dates import add_months, as_date, days_in_month, month_start


def sql_params(
    report_date: dt.date | str = dt.date(2024, 3, 1),
    year: int = 2024,
    start: dt.date | str = dt.date(2023, 1, 1),
    end: dt.date | str = dt.date(2024, 12, 31),
    since: str = "2024-12-01 00:00:00",
) -> dict[str, str]:
    rd = as_date(report_date)
    first = month_start(rd)
    prev_first = add_months(first, -1)
    prev_same_day = prev_first.replace(day=min(rd.day, days_in_month(prev_first)))
    return {
        "year": str(year),
        "prev_year": str(year - 1),
        "next_year": str(year + 1),
        "report_date": rd.isoformat(),
        "report_year": str(rd.year),
        "report_prev_year": str(rd.year - 1),
        "report_next_year": str(rd.year + 1),
        "report_month": str(rd.month),
        "report_day": str(rd.day),
        "day_before": (rd - dt.timedelta(days=1)).isoformat(),
        "month_first": first.isoformat(),
        "month_last": first.replace(day=days_in_month(first)).isoformat(),
        "next_month_first": add_months(first, 1).isoformat(),
        "prev_month_first": prev_first.isoformat(),
        "prev_month_same_day": prev_same_day.isoformat(),
        "start": as_date(start).isoformat(),
        "end": as_date(end).isoformat(),
        "end_next": (as_date(end) + dt.timedelta(days=1)).isoformat(),
        "since": since,
        "cur_col": f"cur_{rd.month:02d}",
        "last_month_col": "prev_12" if rd.month == 1 else f"cur_{rd.month - 1:02d}",
        "last_year_col": f"prev_{rd.month:02d}",
    }


def reference_sql(name: str, **params) -> str:
    """The reference SQL of report ``name`` with its parameters filled in."""
    text = resources.files("daytally.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return Template(text).substitute(sql_params(**params))


def has_reference_sql(name: str) -> bool:
    return resources.files("daytally.plans").joinpath(f"{name}.sql").is_file()
