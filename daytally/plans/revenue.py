"""PL01: revenue calendar, daily revenue and ARPU.

Every revenue report starts from one daily aggregate of the fact table: a
range filter on ``created_at`` that reaches the Parquet scan, then one
``groupBy(day)`` with partial aggregation before the shuffle. The aggregate has
at most one row per day, so everything after it (calendar spine, grid, ARPU)
works on a few hundred rows whatever the size of the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.functions.dates import add_months, as_date, day_of, days_in_month, in_days, month_start
from daytally.functions.money import percent_change, safe_ratio
from daytally.operators.reshape import day_grid
from daytally.operators.spines import days

REVENUE = T.DecimalType(38, 2)
ARPU = T.DecimalType(38, 6)


def daily_totals(revenue: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``day, revenue, abonnement``: sums per calendar day of ``first``..``last``.

    NULL revenue is skipped but its row still adds its ``abonnement``; rows
    without ``created_at`` belong to no day.
    """
    return (
        revenue.where(in_days("created_at", first, last))
        .groupBy(day_of("created_at").alias("day"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("abonnement").alias("abonnement"))
    )


def _on_calendar(spark: SparkSession, daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Daily totals laid on every day of the range; days without rows get 0."""
    spine = days(spark, first, last)
    return spine.join(daily, "day", "left").select(
        "day",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.col("abonnement"),
    )


def daily_revenue(spark: SparkSession, revenue: DataFrame, year: int = 2024) -> DataFrame:
    """``day, month, revenue``: revenue of every day of ``year``, 0 on empty days.

    Always 365 or 366 rows; ``month`` is the two-digit month of ``day``.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    filled = _on_calendar(spark, daily_totals(revenue, first, last), first, last)
    return filled.select("day", F.date_format("day", "MM").alias("month"), "revenue")


def calendar_from_daily(
    spark: SparkSession, daily: DataFrame, years: list[int], with_year: bool
) -> DataFrame:
    """Month rows of ``years`` with ``d01..d31``, month revenue and ARPU.

    ``daily`` holds ``day, revenue, abonnement``. A real day without revenue is
    0 and a day the month lacks (30 February) is NULL, because only real days
    exist on the spine. ARPU is month revenue over month abonnement, a ratio
    of sums, 0 when the divisor is 0 or absent.
    """
    first, last = dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)
    filled = _on_calendar(spark, daily, first, last)
    keys = [F.year("day").alias("year")] if with_year else []
    grid = day_grid(
        filled.withColumn("month", F.month("day")),
        [*keys, "month"],
        F.dayofmonth("day"),
        "revenue",
        extra=[F.sum("revenue").alias("_rev"), F.sum("abonnement").alias("_abon")],
    )
    cells = [F.col(f"d{d:02d}").cast(REVENUE).alias(f"d{d:02d}") for d in range(1, 32)]
    head = [F.col("year").cast("int").alias("year")] if with_year else []
    return grid.select(
        *head,
        F.col("month").cast("int").alias("month"),
        *cells,
        F.coalesce(F.col("_rev"), F.lit(0)).cast(REVENUE).alias("revenue"),
        safe_ratio(F.col("_rev"), F.col("_abon"), 6).alias("arpu"),
    )


def revenue_calendar(spark: SparkSession, revenue: DataFrame, year: int = 2024) -> DataFrame:
    """``month, d01..d31, revenue, arpu``: the PL01 grid of one year, 12 rows."""
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    return calendar_from_daily(spark, daily_totals(revenue, first, last), [year], with_year=False)


def monthly_revenue_arpu(spark: SparkSession, revenue: DataFrame, year: int = 2024) -> DataFrame:
    """``month, revenue, arpu`` for months 1..12 of ``year``, always 12 rows."""
    return revenue_calendar(spark, revenue, year).select("month", "revenue", "arpu")


def revenue_two_year_calendar(
    spark: SparkSession, revenue: DataFrame, report_date: dt.date | str = dt.date(2024, 3, 1)
) -> DataFrame:
    """``year, month, d01..d31, revenue, arpu``: the report year and the year before.

    24 rows from one scan of two years; the years are not compared.
    """
    year = as_date(report_date).year
    first, last = dt.date(year - 1, 1, 1), dt.date(year, 12, 31)
    return calendar_from_daily(spark, daily_totals(revenue, first, last), [year - 1, year], with_year=True)


def revenue_month_summary(revenue: DataFrame, report_date: dt.date | str = dt.date(2024, 3, 1)) -> DataFrame:
    """Month-to-date revenue against the same days of the month before.

    ``revenue_mtd`` covers the first of the report month through the report
    date; ``revenue_prev_mtd`` the first of the month before through the same
    day number, or that month's last day when it is shorter. One scan, two
    conditional sums, one row even without data.
    """
    rd = as_date(report_date)
    cur_first = month_start(rd)
    prev_first = add_months(cur_first, -1)
    prev_last = prev_first.replace(day=min(rd.day, days_in_month(prev_first)))
    scan = revenue.where(in_days("created_at", prev_first, rd))
    sums = scan.agg(
        F.sum(F.when(in_days("created_at", cur_first, rd), F.col("revenue"))).alias("cur"),
        F.sum(F.when(in_days("created_at", prev_first, prev_last), F.col("revenue"))).alias("prev"),
    )
    cur = F.coalesce(F.col("cur"), F.lit(0)).cast(REVENUE)
    prev = F.coalesce(F.col("prev"), F.lit(0)).cast(REVENUE)
    return sums.select(
        cur.alias("revenue_mtd"),
        prev.alias("revenue_prev_mtd"),
        (cur - prev).cast(REVENUE).alias("delta"),
        percent_change(cur, prev).alias("percent_change"),
    )


def _median(values: Column, scale: int) -> Column:
    """The middle of an array of decimals, or the mean of the two middle ones; ``scale`` has room for a half."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return (middle * F.expr("0.5BD")).cast(T.DecimalType(38, scale))


def unusual_days(spark: SparkSession, revenue: DataFrame, year: int = 2024, times: int = 5) -> DataFrame:
    """``day, revenue, baseline, deviation``: days far from what their weekday usually brings.

    The baseline is the median revenue of the year's days of that weekday, and the
    deviation the median distance from it, so a few campaigns or outages move
    neither. A day is unusual if it is more than ``times`` deviations off. Only
    one row per day of the year is compared.
    """
    weekday = Window.partitionBy(F.dayofweek("day"))
    baseline = _median(F.collect_list("revenue").over(weekday), 3)
    off = F.abs(F.col("revenue") - F.col("baseline"))
    days = daily_revenue(spark, revenue, year).withColumn("baseline", baseline).withColumn("off", off.cast(T.DecimalType(38, 3)))
    judged = days.withColumn("deviation", _median(F.collect_list("off").over(weekday), 4))
    return judged.where(F.col("off") > F.col("deviation") * times).select("day", "revenue", "baseline", "deviation")
