"""The raw event log reduced to one row per event.

The charging platform re-sends events, so several rows may share an
``event_id``. The row that counts is the first to arrive (earliest
``ingested_at``) among rows with a timestamp; later copies are replays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import day_of, in_days

# Actions of the charging platform, after trimming and lower-casing.
ACTIONS = ("register", "renew", "cancel")

# Conditions on raw rows. Copies of an event share its action, so these may come before the
# dedupe, where they keep other events out of the shuffle. A copy may lack the amount or the
# channel that another one has, so conditions on those must wait until the first arrival is known.
REGISTERED = "lower(action) = 'register'"
CANCELLED = "lower(action) = 'cancel'"
CHANGED = "lower(action) IN ('register', 'cancel')"

EVENT_COLUMNS = (
    "event_id",
    "ts",
    "subscriber_id",
    "service_name",
    "channel",
    "action",
    "amount",
    "ingested_at",
)


def normalised_action(col: Column | str = "action") -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(col))


def first_arrivals(events: DataFrame) -> DataFrame:
    """Keep, for each ``event_id``, the row with the earliest ``ingested_at``.

    One shuffle on ``event_id`` (near-unique, so no hot key), then a sort
    within each partition. Rows equal in ``event_id`` and ``ingested_at`` are
    copies of one another, so any of them may be kept; ordering by
    ``ingested_at`` alone lets the scan read only the columns a caller uses.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("ingested_at").asc_nulls_last())
    return (
        events.withColumn("_arrival", F.row_number().over(w))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def distinct_events(
    events: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    only: str | None = None,
) -> DataFrame:
    """One row per event with a timestamp, optionally on days ``first``..``last``.

    Adds ``day`` (calendar date of ``ts``) and ``act`` (lower-cased action).
    Rows with NULL ``ts`` are ignored. The day filter and the condition
    ``only`` (SQL, such as ``REGISTERED``) run before the dedupe, so they reach
    the Parquet scan; copies of an event share its timestamp and its action.
    """
    cond = F.col("ts").isNotNull()
    if first is not None and last is not None:
        cond = cond & in_days("ts", first, last)
    if only is not None:
        cond = cond & F.expr(only)
    return (
        first_arrivals(events.where(cond))
        .withColumn("day", day_of("ts"))
        .withColumn("act", F.lower(F.col("action")))
    )


def register_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("act") == "register")


def cancel_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("act") == "cancel")


def charges(events: DataFrame) -> DataFrame:
    """Events that charged money: any action with a non-NULL amount."""
    return events.where(F.col("amount").isNotNull())
