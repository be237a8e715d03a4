"""Daily rollups of the raw event log: the tables the reports read.

Each rollup starts from the distinct events (one row per ``event_id``, see
``daytally.operators.events``) and aggregates per day with partial
aggregation before the shuffle, so a subscriber or service holding a large
share of the log costs one row per map task, not one task.

The subscriber base needs the order of events per subscriber and service. It
first keeps the last state of each (service, subscriber, day) by an
aggregation, which a hot subscriber cannot skew, and only then compares
consecutive days per pair: that step sees at most one row per pair and day,
bounded by the calendar, not by the volume of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import as_date, as_midnight, day_of
from daytally.operators.events import (
    ACTIONS,
    EVENT_COLUMNS,
    cancel_events,
    charges,
    distinct_events,
    first_arrivals,
    normalised_action,
    register_events,
)
from daytally.operators.spines import with_days

SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2024, 12, 31)
REVENUE = "decimal(38,2)"


def _in_span(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return events.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))


def _counts(events: DataFrame, key: str) -> DataFrame:
    return events.groupBy(key, "day").agg(F.count(F.lit(1)).alias("quantity")).select(
        key, as_midnight("day").alias("created_at"), "quantity"
    )


def new_registrations(events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """``service_name, created_at, quantity``: register events per service and day."""
    return _counts(register_events(_in_span(events, as_date(start), as_date(end))), "service_name")


def cancellations(events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """``service_name, created_at, quantity``: cancel events per service and day."""
    return _counts(cancel_events(_in_span(events, as_date(start), as_date(end))), "service_name")


def channel_registrations(events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """``channel, created_at, quantity``: register events per sales channel and day."""
    regs = register_events(_in_span(events, as_date(start), as_date(end))).where(F.col("channel").isNotNull())
    return _counts(regs, "channel")


def daily_revenue(events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """``created_at, revenue, abonnement`` in the layout of ``revenue_vas``.

    ``abonnement`` is the exact number of distinct subscribers charged that
    day; Spark plans it as a second aggregation level on (day, subscriber),
    so a subscriber charged many times collapses before the final count.
    """
    paid = charges(_in_span(events, as_date(start), as_date(end)))
    return paid.groupBy("day").agg(
        F.sum("amount").cast(REVENUE).alias("revenue"),
        F.count_distinct("subscriber_id").alias("abonnement"),
    ).select(as_midnight("day").alias("created_at"), "revenue", "abonnement")


def daily_revenue_estimate(events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """``created_at, revenue, abonnement_estimate``: exact revenue, estimated subscribers.

    Each day has one sketch of its subscribers with 2^15 registers, a standard
    error of about 0.5%. Sketches merge before the shuffle, so no subscriber
    ids are moved and the log is read once.
    """
    paid = charges(_in_span(events, as_date(start), as_date(end)))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("subscriber_id", 15))
    return paid.groupBy("day").agg(
        F.sum("amount").cast(REVENUE).alias("revenue"), estimate.cast("double").alias("abonnement_estimate")
    ).select(as_midnight("day").alias("created_at"), "revenue", "abonnement_estimate")


def service_revenue(events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """``service_name, created_at, revenue``: charged amounts per service and day."""
    paid = charges(_in_span(events, as_date(start), as_date(end)))
    return paid.groupBy("service_name", "day").agg(F.sum("amount").cast(REVENUE).alias("revenue")).select(
        "service_name", as_midnight("day").alias("created_at"), "revenue"
    )


def state_changes(events: DataFrame, end=SPAN_END) -> DataFrame:
    """``service_name, subscriber_id, day, delta``: how each day left a subscriber's state.

    One row per pair and day with a register or cancel event: 1 if the day put
    the subscriber on the service, -1 if it took them off, 0 otherwise.
    """
    end = as_date(end)
    rc = events.where(F.col("act").isin("register", "cancel") & (F.col("day") <= F.lit(end)))
    last = rc.groupBy("service_name", "subscriber_id", "day").agg(
        F.max(F.struct("ts", "event_id", (F.col("act") == "register").cast("int").alias("on"))).alias("last")
    )
    w = Window.partitionBy("service_name", "subscriber_id").orderBy("day")
    states = last.select("service_name", "subscriber_id", "day", F.col("last.on").alias("on"))
    return states.withColumn("delta", F.col("on") - F.lag("on", 1, 0).over(w)).drop("on")


def subscription_changes(events: DataFrame, end=SPAN_END) -> DataFrame:
    """``service_name, day, delta``: net subscribers gained per service and day.

    A subscriber is on a service after a register and off after a cancel; a
    repeated register or an unmatched cancel changes nothing. There is a row
    for every service and day with a register or cancel event, with a
    ``delta`` of 0 when no state changed, so the result also lists every
    service that has such events.
    """
    changes = state_changes(events, end)
    return changes.groupBy("service_name", "day").agg(F.sum("delta").alias("delta"))


def subscriber_base(events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """``service_name, created_at, quantity``: subscribers on each service at each day's end.

    One row per service with a register or cancel event and per day from
    ``start`` to ``end``, no gaps; events before ``start`` count.
    """
    return base_from_changes(subscription_changes(events, end), start, end)


def base_from_changes(deltas: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The subscriber base from per (service, day) changes, summed up to each day.

    ``deltas`` holds ``service_name, day, delta`` (several rows per key are
    added); every service in it gets a row for each day from ``start`` to
    ``end``. Changes before ``start`` are folded onto one opening day, then
    each change row carries its running total forward until the service's
    next change, so the changes are read once: no join with a service list
    and no second pass over the log. A service's first row also fills the
    days before its first change with 0. Rows per service are bounded by the
    calendar.
    """
    start, end = as_date(start), as_date(end)
    opening_day = start - dt.timedelta(days=1)
    folded = deltas.groupBy(
        "service_name", F.greatest(F.col("day"), F.lit(opening_day)).alias("day")
    ).agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("service_name").orderBy("day")
    running = folded.select(
        "service_name",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lead("day").over(w).alias("next_day"),
        F.lag("day").over(w).isNull().alias("first"),
    )
    low = F.when(F.col("first"), F.lit(start)).otherwise(F.greatest(F.col("day"), F.lit(start)))
    high = F.least(F.coalesce(F.date_sub(F.col("next_day"), 1), F.lit(end)), F.lit(end))
    days = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<date>"))
    spread = running.select("service_name", "day", "total", F.explode(days).alias("on_day"))
    quantity = F.when(F.col("on_day") < F.col("day"), F.lit(0)).otherwise(F.col("total"))
    return spread.select(
        "service_name", as_midnight("on_day").alias("created_at"), quantity.cast("bigint").alias("quantity")
    )


def clean_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into clean events and quarantined rows.

    Clean: one row per ``event_id`` among rows with a timestamp and a known
    action, the earliest arrival kept, ``action`` trimmed and lower-cased,
    every other column as it was, plus ``day`` for partitioning. Quarantine:
    the rows left out, with ``reason`` ``'missing_ts'`` or ``'unknown_action'``.
    Later copies of a kept event are replays and are dropped.
    """
    act = normalised_action("action")
    valid = F.col("ts").isNotNull() & act.isin(*ACTIONS)
    kept = first_arrivals(raw.where(valid).withColumn("action", act))
    clean = kept.select(*EVENT_COLUMNS, day_of("ts").alias("day"))
    quarantine = raw.where(~F.coalesce(valid, F.lit(False))).select(
        *EVENT_COLUMNS,
        F.when(F.col("ts").isNull(), F.lit("missing_ts")).otherwise(F.lit("unknown_action")).alias("reason"),
    )
    return clean, quarantine


def late_event_days(raw: DataFrame, since: dt.datetime | str = "2024-12-01 00:00:00") -> DataFrame:
    """``day, n_rows, n_events``: event days touched by rows arriving at or after ``since``.

    Counts every such row (copies and replays included) and its distinct
    events, so those days' rollups can be recomputed.
    """
    since = dt.datetime.fromisoformat(str(since)) if not isinstance(since, dt.datetime) else since
    late = raw.where((F.col("ingested_at") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")) & F.col("ts").isNotNull())
    return late.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events")
    )


def events_for(raw: DataFrame, start=SPAN_START, end=SPAN_END, only: str | None = None) -> DataFrame:
    """Distinct events on days ``start``..``end`` that meet ``only`` (both filters reach the scan)."""
    return distinct_events(raw, as_date(start), as_date(end), only)


def events_until(raw: DataFrame, end=SPAN_END, only: str | None = None) -> DataFrame:
    """Distinct events up to the end of day ``end``, all history included."""
    end = as_date(end)
    return distinct_events(raw.where(F.col("ts") < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz")), only=only)


__all__ = [
    "base_from_changes",
    "cancellations",
    "channel_registrations",
    "clean_events",
    "daily_revenue",
    "daily_revenue_estimate",
    "events_for",
    "events_until",
    "late_event_days",
    "new_registrations",
    "service_revenue",
    "state_changes",
    "subscriber_base",
    "subscription_changes",
]
