"""The PL01, PL03 and PL04 reports computed straight from the event log.

They reuse the report shapes of the stored-table versions: the event log is
first reduced to daily counts (or daily revenue) per key, and those feed the
same grid, calendar and comparison code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import add_months, as_date, month_bounds, month_start
from daytally.functions.names import DEFAULT_ALIASES, map_service_name
from daytally.operators.events import CANCELLED, CHANGED, REGISTERED, charges
from daytally.plans import rollups
from daytally.plans.channels import compare_channels, period_totals
from daytally.plans.revenue import calendar_from_daily
from daytally.plans.subscribers import DEFAULT_REPORT_DATE, service_day_counts


def _month_events(raw: DataFrame, report_date: dt.date, only: str) -> DataFrame:
    first, last = month_bounds(report_date)
    return rollups.events_for(raw, first, last, only)


def _mapped_counts(events: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    return events.groupBy("day", map_service_name("service_name", aliases).alias("service_name")).agg(
        F.count(F.lit(1)).alias("quantity")
    )


def new_registrations_report(
    raw: DataFrame,
    services: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """``day, service_name, quantity``: register events per active service and day of the month."""
    rd = as_date(report_date)
    counts = _mapped_counts(_month_events(raw, rd, REGISTERED), aliases)
    return service_day_counts(counts, services, rd, aliases)


def cancellations_report(
    raw: DataFrame,
    services: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """``day, service_name, quantity``: cancel events per active service and day of the month."""
    rd = as_date(report_date)
    counts = _mapped_counts(_month_events(raw, rd, CANCELLED), aliases)
    return service_day_counts(counts, services, rd, aliases)


def subscriber_base_report(
    raw: DataFrame,
    services: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """``day, service_name, quantity``: subscribers on each active service at each day's end.

    Counts are taken per raw service name over all history up to the month's
    end, then summed over the raw names that map to one service.
    """
    rd = as_date(report_date)
    first, last = month_bounds(rd)
    base = rollups.subscriber_base(rollups.events_until(raw, last, CHANGED), first, last)
    mapped = base.select(
        F.to_date("created_at").alias("day"),
        map_service_name("service_name", aliases).alias("service_name"),
        "quantity",
    )
    return service_day_counts(mapped, services, rd, aliases)


def subscriber_churn(
    raw: DataFrame,
    services: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """``day, service_name, quantity``: subscribers lost per active service and day of the month.

    A subscriber is lost on a day if they were on the service at the end of the
    day before and are off it at the end of this one. Losses are counted per raw
    service name and summed over the names that map to one service.
    """
    rd = as_date(report_date)
    first, last = month_bounds(rd)
    changes = rollups.state_changes(rollups.events_until(raw, last, CHANGED), last)
    lost = changes.where((F.col("delta") == -1) & (F.col("day") >= F.lit(first)))
    return service_day_counts(_mapped_counts(lost, aliases), services, rd, aliases)


def channel_comparison(
    raw: DataFrame,
    channels: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    month_zero_base: int = 100,
) -> DataFrame:
    """The PL04 comparison over register events instead of the stored channel table."""
    rd = as_date(report_date)
    first = month_start(rd)
    events = rollups.events_for(raw, add_months(first, -1), add_months(first, 1) - dt.timedelta(days=1), REGISTERED)
    facts = events.select("channel", F.col("ts").alias("created_at"), F.lit(1).cast("bigint").alias("quantity"))
    return compare_channels(period_totals(facts, rd), channels, month_zero_base)


def revenue_calendar(spark: SparkSession, raw: DataFrame, year: int = 2024) -> DataFrame:
    """``month, d01..d31, revenue, arpu`` of ``year`` from charged events.

    A day's abonnement is its number of distinct charged subscribers; ARPU is
    month revenue over the sum of those daily counts.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    paid = charges(rollups.events_for(raw, first, last))
    daily = paid.groupBy("day").agg(
        F.sum("amount").alias("revenue"), F.count_distinct("subscriber_id").alias("abonnement")
    )
    return calendar_from_daily(spark, daily, [year], with_year=False)
