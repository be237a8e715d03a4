"""Subscription periods, and how many of them overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import day_of
from daytally.operators.events import CHANGED, distinct_events

PAIR = ("subscriber_id", "service_name")


def subscription_periods(events: DataFrame) -> DataFrame:
    """``subscriber_id, service_name, started_at, ended_at``: one row per unbroken stay on a service.

    A stay begins with the register that puts a subscriber on and ends with the
    next cancel; ``ended_at`` is NULL while it lasts. Repeated registers and
    cancels change nothing. Events are taken in order of ``ts``, then ``event_id``.

    Equal events in a row are merged within each day first. Merged runs with
    others of the same day on both sides are settled by these. Only the first and
    last run of a day must look at other days, so a line that comes and goes all
    day long is never one large group.
    """
    changes = distinct_events(events, only=CHANGED).select(*PAIR, "day", "ts", "event_id", (F.col("act") == "register").alias("on"))
    in_day = Window.partitionBy(*PAIR, "day").orderBy("ts", "event_id")
    runs = (
        changes.withColumn("before", F.lag("on").over(in_day))
        .where("before IS NULL OR before != on")
        .withColumn("until", F.lead("ts").over(in_day))
    )
    inner_day = F.when(F.col("before").isNotNull() & F.col("until").isNotNull(), F.col("day"))
    across = Window.partitionBy(*PAIR, inner_day)
    # The next cancel on a later day starts a run there, or ends one that goes on from here.
    stop = F.when(F.col("on"), F.col("until")).otherwise(F.col("ts"))
    later = across.orderBy(F.desc("ts"), F.desc("event_id")).rowsBetween(Window.unboundedPreceding, -1)
    was_on = F.coalesce("before", F.lag("on").over(across.orderBy("ts", "event_id")), F.lit(False))
    return (
        runs.withColumn("was_on", was_on)
        .withColumn("ended_at", F.coalesce("until", F.last(stop, ignorenulls=True).over(later)))
        .where("on AND NOT was_on")
        .select(*PAIR, F.col("ts").alias("started_at"), "ended_at")
    )


def peak_subscribers(periods: DataFrame) -> DataFrame:
    """``service_name, periods, open_periods, peak_subscribers, peak_at`` from subscription periods.

    A sweep over starts and ends: each instant counts after all that happens at
    it. ``peak_at`` is the first instant of the peak, NULL if nobody ever stayed.
    Running totals are taken within each day, then over the days of a service.
    """
    steps = F.array(*[F.struct(F.col(at).alias("at"), F.lit(step).alias("step")) for at, step in (("started_at", 1), ("ended_at", -1))])
    instants = periods.select("service_name", F.inline(steps)).where("at IS NOT NULL").groupBy("service_name", "at").agg(F.sum("step").alias("step"))
    in_day = Window.partitionBy("service_name", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = instants.withColumn("day", day_of("at")).withColumn("level", F.sum("step").over(in_day))
    # The least negated level is the highest one, at its earliest instant.
    days = levels.groupBy("service_name", "day").agg(F.sum("step").alias("change"), F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("peak"))
    opening = F.coalesce(F.sum("change").over(Window.partitionBy("service_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peaks = (
        days.select("service_name", F.struct((F.col("peak.below") - opening).alias("below"), "peak.at").alias("peak"))
        .groupBy("service_name")
        .agg(F.min("peak").alias("peak"))
    )
    counts = periods.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col("ended_at").isNull()).alias("open_periods")
    )
    highest = F.greatest(-F.col("peak.below"), F.lit(0))
    return counts.join(peaks, "service_name").select(
        "service_name", "periods", "open_periods", highest.alias("peak_subscribers"), F.when(highest > 0, F.col("peak.at")).alias("peak_at")
    )
