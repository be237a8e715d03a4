"""Distinct paying subscribers over any days, from one small summary per day.

Distinct counts don't add up: someone who pays on two days is one payer of the
month. A summary is a sketch of the subscribers charged on a day. Sketches merge,
so any range of days is answered from the stored summaries alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import as_date
from daytally.operators.events import charges, distinct_events

# 2^14 registers a sketch: 16 KB a day at most, and a standard error of 0.8% also after merging.
SKETCH_BITS = 14
PERIODS = ("day", "month", "year")


def daily_payers(events: DataFrame) -> DataFrame:
    """``day, payers``: a sketch of the subscribers charged on each day, in day order."""
    paid = charges(distinct_events(events))
    return paid.groupBy("day").agg(F.hll_sketch_agg("subscriber_id", SKETCH_BITS).alias("payers"))


def refreshed(stored: DataFrame, fresh: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Stored summaries with those of the days ``first`` to ``last`` replaced by fresh ones."""
    touched = F.col("day").between(F.lit(as_date(first)), F.lit(as_date(last)))
    return stored.where(~touched).unionByName(fresh.where(touched))


def _estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("payers")).cast("double")


def payers_between(stored: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """``payers_estimate`` in one row: different subscribers charged on the days ``first`` to ``last``."""
    days = stored.where(F.col("day").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return days.agg(F.coalesce(_estimate(), F.lit(0.0)).alias("payers_estimate"))


def payers_by_period(stored: DataFrame) -> DataFrame:
    """``period, first_day, payers_estimate`` for every day, month and year with a charge."""
    first_days = [F.col("day") if period == "day" else F.trunc("day", period) for period in PERIODS]
    starts = [F.struct(F.lit(period).alias("period"), day.alias("first_day")) for period, day in zip(PERIODS, first_days)]
    return stored.select(F.inline(F.array(*starts)), "payers").groupBy("period", "first_day").agg(
        _estimate().alias("payers_estimate")
    )
