"""Calendar spines: generated rows that make a series gap-free.

A spine is built with ``explode(sequence(...))`` on the executors, never by a
recursive query or a driver-side loop. Attaching a spine to a dimension is a
generator over that dimension's rows, not a join, so no cross product of two
tables is ever planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import day_range, month_bounds


def days(spark: SparkSession, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` to ``last``, inclusive."""
    return spark.range(1).select(F.explode(day_range(first, last)).alias(name))


def year_days(spark: SparkSession, year: int, name: str = "day") -> DataFrame:
    """Every day of a year: 365 or 366 rows."""
    return days(spark, dt.date(year, 1, 1), dt.date(year, 12, 31), name)


def year_months(spark: SparkSession, year: int) -> DataFrame:
    """The twelve months of a year as ``month`` 1..12 with their first day."""
    return spark.range(1, 13).select(
        F.col("id").cast("int").alias("month"),
        F.make_date(F.lit(year), F.col("id").cast("int"), F.lit(1)).alias("month_start"),
    )


def month_days(spark: SparkSession, day: dt.date, name: str = "day") -> DataFrame:
    """Every day of the month holding ``day``."""
    first, last = month_bounds(day)
    return days(spark, first, last, name)


def with_days(df: DataFrame, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """Each row of ``df`` repeated once per day from ``first`` to ``last``.

    Used to lay a dimension (services, channels) over a calendar: the output
    has exactly rows x days rows.
    """
    return df.select("*", F.explode(day_range(first, last)).alias(name))
