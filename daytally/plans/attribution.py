"""Revenue credited to the sales channel that won the subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.events import distinct_events

PAIR = ("subscriber_id", "service_name")


def revenue_by_winning_channel(events: DataFrame) -> DataFrame:
    """``month, channel, charges, revenue, subscribers``: each charge credited to the latest registration before it.

    The registration is that of the same subscriber and service, by ``ts`` and
    then ``event_id``; a charged registration is credited to its own channel.
    ``channel`` is NULL where there is none, or where it names no channel.

    This is an as-of join without a join. A charge first looks back within its
    day. What it finds there, or doesn't, is summed up per channel, so that the
    look back over earlier days sees a few rows per day, however busy a line is.
    """
    registration = F.when(F.col("act") == "register", F.struct("ts", "event_id", "channel"))
    so_far = Window.partitionBy(*PAIR, "day").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    told = distinct_events(events).where("act = 'register' OR amount IS NOT NULL")
    in_day = told.select(*PAIR, "day", "amount", F.last(registration, ignorenulls=True).over(so_far).alias("winner"))
    days = in_day.groupBy(*PAIR, "day", F.col("winner").isNotNull().alias("won"), F.col("winner.channel").alias("channel")).agg(
        F.count("amount").alias("charges"), F.sum("amount").alias("revenue"), F.max("winner").alias("latest")
    )
    earlier_days = Window.partitionBy(*PAIR).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    before = F.max("latest").over(earlier_days)["channel"]
    credited = days.withColumn("channel", F.when(F.col("won"), F.col("channel")).otherwise(before)).where("charges > 0")
    per_subscriber = credited.groupBy(F.trunc("day", "month").alias("month"), "channel", "subscriber_id").agg(
        F.sum("charges").alias("charges"), F.sum("revenue").alias("revenue")
    )
    return per_subscriber.groupBy("month", "channel").agg(
        F.sum("charges").alias("charges"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("subscribers"),
    )
