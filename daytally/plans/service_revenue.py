"""PL02: daily revenue per service for two years, with month subtotals.

Rows are ``specific_day`` labels '1'..'31' plus two subtotals per active
service; columns are the 12 months of the report year (``cur_mm``) and of the
year before (``prev_mm``), then changes against last month and last year.

The daily revenue is laid on a two-year calendar per service. Each calendar
row is tagged with every label it contributes to (its day number, the month
subtotal, and the month-to-date subtotal when its day is not after the report
day), so one aggregation builds all rows and all 24 month columns at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import as_date, in_days
from daytally.functions.labels import DAY_SUBTOTAL_LABELS, day_label_sort_key
from daytally.functions.money import percent_change
from daytally.functions.names import DEFAULT_ALIASES, map_service_name
from daytally.operators.spines import with_days
from daytally.plans.subscribers import active_services

REVENUE = "decimal(38,2)"
MONTH_TOTAL, MONTH_TO_DATE = DAY_SUBTOTAL_LABELS


def month_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{m:02d}" for m in range(1, 13)]


def service_revenue_comparison(
    service_daily: DataFrame,
    services: DataFrame,
    report_date: dt.date | str = dt.date(2024, 3, 1),
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """The PL02 table from daily revenue per raw service name.

    ``service_daily`` holds ``service_name, created_at, revenue`` (one or more
    rows per service and day, as the service revenue rollup stores them).
    """
    rd = as_date(report_date)
    year, month, day_no = rd.year, rd.month, rd.day
    first, last = dt.date(year - 1, 1, 1), dt.date(year, 12, 31)
    daily = (
        service_daily.where(in_days("created_at", first, last))
        .groupBy(
            F.to_date("created_at").alias("day"),
            map_service_name("service_name", aliases).alias("service_name"),
        )
        .agg(F.sum("revenue").alias("revenue"))
    )
    grid = with_days(active_services(services, aliases), first, last)
    filled = grid.join(daily, ["service_name", "day"], "left").select(
        "service_name",
        F.year("day").alias("y"),
        F.month("day").alias("m"),
        F.dayofmonth("day").alias("dom"),
        F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"),
    )
    day_label = F.col("dom").cast("string")
    labels = F.when(
        F.col("dom") <= F.lit(day_no), F.array(day_label, F.lit(MONTH_TOTAL), F.lit(MONTH_TO_DATE))
    ).otherwise(F.array(day_label, F.lit(MONTH_TOTAL)))
    tagged = filled.select("service_name", "y", "m", "revenue", F.explode(labels).alias("specific_day"))
    cells = []
    for prefix, y in (("cur", year), ("prev", year - 1)):
        for m in range(1, 13):
            hit = (F.col("y") == F.lit(y)) & (F.col("m") == F.lit(m))
            cells.append(F.sum(F.when(hit, F.col("revenue"))).cast(REVENUE).alias(f"{prefix}_{m:02d}"))
    table = tagged.groupBy("service_name", "specific_day").agg(*cells)

    cur = F.col(f"cur_{month:02d}")
    last_month = F.col("prev_12") if month == 1 else F.col(f"cur_{month - 1:02d}")
    last_year = F.col(f"prev_{month:02d}")
    zero = F.lit(0).cast(REVENUE)
    position = (
        F.when(F.col("specific_day") == F.lit(MONTH_TOTAL), F.lit(32))
        .when(F.col("specific_day") == F.lit(MONTH_TO_DATE), F.lit(33))
        .otherwise(F.col("specific_day").cast("int"))
    )
    return table.select(
        "service_name",
        "specific_day",
        position.cast("int").alias("position"),
        (F.coalesce(cur, zero) - F.coalesce(last_month, zero)).cast(REVENUE).alias("mom_delta"),
        percent_change(cur, last_month).alias("mom_pct"),
        (F.coalesce(cur, zero) - F.coalesce(last_year, zero)).cast(REVENUE).alias("yoy_delta"),
        percent_change(cur, last_year).alias("yoy_pct"),
        *month_columns("cur"),
        *month_columns("prev"),
    )


def service_revenue_listing(export: DataFrame) -> DataFrame:
    """Every row of a service revenue export in report order, with ``position``.

    Rows are ordered by service, then numeric day labels, then the two
    subtotal labels (tied at 32, broken by the label), then any other label.
    ``position`` numbers each service's rows from 1 and stands after the label;
    all other columns stay as they are. The window holds one service's labels,
    so it stays small.
    """
    w = Window.partitionBy("service_name").orderBy(
        day_label_sort_key("specific_day").asc_nulls_last(), F.col("specific_day").asc_nulls_last()
    )
    keys = ("service_name", "specific_day")
    rest = [c for c in export.columns if c not in (*keys, "position")]
    return export.select(*keys, F.row_number().over(w).alias("position"), *rest)
