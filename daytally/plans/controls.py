"""Control reports: where the stored report tables and their sources disagree."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import as_date, day_of, in_days, month_bounds
from daytally.functions.names import DEFAULT_ALIASES, map_service_name
from daytally.operators.events import distinct_events
from daytally.plans.subscribers import DEFAULT_REPORT_DATE

AMOUNT = "decimal(38,2)"


def rollup_reconciliation(
    events: DataFrame, revenue: DataFrame, registrations: DataFrame, cancellations: DataFrame, channels: DataFrame
) -> DataFrame:
    """``rollup, name, day, stored, from_events, difference``: days on which a stored table departs from the log.

    ``rollup`` is 'revenue' (no name), 'new_register' and 'cancel' (by service)
    or 'channel'. Each event yields its entries at once, so the log is read and
    deduplicated a single time, and stored rows and entries meet in one
    aggregation instead of a join. A side without rows counts as 0.
    """
    entry = lambda rollup, name, value: F.struct(
        F.lit(rollup).alias("rollup"), name.cast("string").alias("name"), value.cast(AMOUNT).alias("value")
    )
    registered, one = F.col("act") == "register", F.lit(1)
    entries = F.array(
        F.when(F.col("amount").isNotNull(), entry("revenue", F.lit(None), F.col("amount"))),
        F.when(registered, entry("new_register", F.col("service_name"), one)),
        F.when(registered & F.col("channel").isNotNull(), entry("channel", F.col("channel"), one)),
        F.when(F.col("act") == "cancel", entry("cancel", F.col("service_name"), one)),
    )
    counted = distinct_events(events).select("day", F.explode(F.array_compact(entries)).alias("e"))
    none = F.lit(None).cast(AMOUNT)

    def stored(table: DataFrame, rollup: str, name: Column, value: str) -> DataFrame:
        rows = table.where(F.col("created_at").isNotNull())
        return rows.select(
            F.lit(rollup).alias("rollup"),
            name.cast("string").alias("name"),
            day_of("created_at").alias("day"),
            F.col(value).cast(AMOUNT).alias("stored"),
            none.alias("from_events"),
        )

    sides = [
        counted.select("e.rollup", "e.name", "day", none.alias("stored"), F.col("e.value").alias("from_events")),
        stored(revenue, "revenue", F.lit(None), "revenue"),
        stored(registrations, "new_register", F.col("service_name"), "quantity"),
        stored(cancellations, "cancel", F.col("service_name"), "quantity"),
        stored(channels.where(F.col("channel").isNotNull()), "channel", F.col("channel"), "quantity"),
    ]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(c)
    sums = reduce(DataFrame.unionByName, sides).groupBy("rollup", "name", "day").agg(total("stored"), total("from_events"))
    return sums.withColumn("difference", (F.col("stored") - F.col("from_events")).cast(AMOUNT)).where("difference != 0")


def unreported_facts(
    service_facts: Mapping[str, DataFrame],
    channel_facts: DataFrame,
    services: DataFrame,
    channels: DataFrame,
    report_date: dt.date | str = DEFAULT_REPORT_DATE,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """``source, name, n_rows, quantity, reason``: facts of the month that the service and channel reports leave out.

    ``service_facts`` maps a source's name to its daily table. Facts are left
    out when no active catalogue row has their name, with services compared
    after merging aliases: ``reason`` is 'inactive' if the catalogue has the
    name and 'unknown' if not. Facts are summed by name before the join.
    """
    first, last = month_bounds(as_date(report_date))
    mapped = lambda name: map_service_name(name, aliases)

    def left_out(source: str, facts: DataFrame, name: str, catalogue: DataFrame, compared) -> DataFrame:
        known = catalogue.groupBy(compared(F.col(name)).alias("known")).agg(
            F.max(F.coalesce(F.col("status") == 1, F.lit(False))).alias("active")
        )
        sums = facts.where(in_days("created_at", first, last)).groupBy(F.col(name).alias("name")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")
        )
        joined = sums.join(known, compared(F.col("name")) == F.col("known"), "left")
        return joined.where(~F.coalesce("active", F.lit(False))).select(
            F.lit(source).alias("source"),
            "name",
            "n_rows",
            "quantity",
            F.when(F.col("active").isNull(), "unknown").otherwise("inactive").alias("reason"),
        )

    parts = [left_out(source, facts, "service_name", services, mapped) for source, facts in service_facts.items()]
    parts.append(left_out("channel", channel_facts, "channel", channels, lambda name: name))
    return reduce(DataFrame.unionByName, parts)
