"""PL03: subscriber base, new registrations and cancellations per service and day.

The three sheets share one shape: every day of the report month for every
active service, with the day's summed quantity or 0. The facts are filtered to
the month at the scan and aggregated per (day, mapped name) before any join;
the grid is the active-service list with the month's days generated on each
row, so no cross join and no broadcast of facts is ever planned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import as_date, day_of, days_in_month, in_days, month_bounds
from daytally.functions.names import DEFAULT_ALIASES, map_service_name
from daytally.operators.reshape import day_grid, transpose
from daytally.operators.spines import with_days

DEFAULT_REPORT_DATE = dt.date(2024, 3, 1)

# Sheet names of the PL03 report and the fact table each one reads.
SHEETS = (("base", "accumulate_by_day"), ("new", "new_register_by_day"), ("cancel", "cancle_by_day"))


def active_services(services: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """``service_name``: distinct mapped names of catalogue rows with status 1.

    The status filter runs before the mapping, so a merged name is active
    when any of its source names is.
    """
    return (
        services.where(F.col("status") == 1)
        .select(map_service_name("service_name", aliases).alias("service_name"))
        .distinct()
    )


def service_day_scaffold(services: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> DataFrame:
    """``service_name, specific_day``: each active service with labels '1'..'31'."""
    labels = F.array(*[F.lit(str(d)) for d in range(1, 32)])
    return active_services(services, aliases).select("service_name", F.explode(labels).alias("specific_day"))


def service_day_counts(
    totals: DataFrame,
    services: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """Lay per-day totals on the grid of month days x active services.

    ``totals`` holds ``day, service_name, quantity`` with names already
    mapped; several rows per key are summed. Names outside the active list
    drop out at the join, and empty cells become 0.
    """
    first, last = month_bounds(as_date(report_date))
    grid = with_days(active_services(services, aliases), first, last)
    summed = (
        totals.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
        .groupBy("day", "service_name")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return grid.join(summed, ["day", "service_name"], "left").select(
        "day",
        "service_name",
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )


def facts_by_day(
    facts: DataFrame,
    services: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """``day, service_name, quantity`` for one daily fact table (one PL03 sheet).

    Sums ``quantity`` per calendar day and mapped name over the report month,
    later days of the month included. Works for the subscriber base (already
    cumulative, so no running sum), new registrations and cancellations.
    """
    first, last = month_bounds(as_date(report_date))
    totals = (
        facts.where(in_days("created_at", first, last))
        .groupBy(day_of("created_at").alias("day"), map_service_name("service_name", aliases).alias("service_name"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    return service_day_counts(totals, services, report_date, aliases)


def service_day_matrix(daily: DataFrame, report_date: dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """``service_name, d01..dNN``: one row per service, one column per day of the month."""
    n = days_in_month(as_date(report_date))
    grid = day_grid(daily, ["service_name"], F.dayofmonth("day"), "quantity", n_days=n)
    return grid.select("service_name", *[F.col(f"d{d:02d}").cast("bigint") for d in range(1, n + 1)])


def legacy_wide_grid(
    daily: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    services: DataFrame | None = None,
) -> DataFrame:
    """The legacy sheet layout: one row per day, one column per active service.

    Column names are the service names, read from the catalogue's list of
    active services: from the catalogue ``services`` when given, which
    avoids evaluating ``daily`` twice, else from ``daily``. Cells are the
    day's quantity.
    """
    names_from = active_services(services) if services is not None else daily.select("service_name")
    names = sorted(r[0] for r in names_from.distinct().collect())
    long = daily.select(F.date_format("day", "dd").alias("day"), "service_name", "quantity")
    cells = [
        F.sum(F.when(F.col("service_name") == F.lit(name), F.col("quantity"))).alias(f"_s{i}")
        for i, name in enumerate(names)
    ]
    wide = long.groupBy("day").agg(*cells)
    return wide.toDF("day", *names)


def transpose_grid(wide: DataFrame, report_date: dt.date | str | None = None) -> DataFrame:
    """``service_name, d01..dNN`` from the legacy wide grid (days as rows).

    With ``report_date`` the day labels are the days of its month, known
    without reading the grid; otherwise they are read from it.
    """
    names = wide.columns[1:]
    labels = None
    if report_date is not None:
        labels = [f"{d:02d}" for d in range(1, days_in_month(as_date(report_date)) + 1)]
    flipped = transpose(wide.orderBy("day"), "day", "service_name", "bigint", column_names=names, row_labels=labels)
    return flipped.toDF("service_name", *[f"d{c}" for c in flipped.columns[1:]])


def transpose_grid_back(grid: DataFrame) -> DataFrame:
    """The legacy wide grid (``day`` '01'.. as rows) from ``service_name, dNN`` rows."""
    flipped = transpose(grid, "service_name", "day", "bigint")
    return flipped.withColumn("day", F.substring("day", 2, 2))
