"""The stored rollups stay complete over late events, skipped days and changed dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from daytally.operators.events import REGISTERED
from daytally.plans import event_reports, jobs, rollups, subscribers
from daytally.plans.employees import table_key_check
from daytally.schemas import SUBSCRIPTION_EVENTS

FIRST, LAST = dt.date(2023, 1, 1), dt.date(2024, 12, 31)


def event(event_id, ts, amount, ingested_at=None, action="renew", subscriber=1, service="A"):
    at = dt.datetime.fromisoformat(ts)
    arrived = dt.datetime.fromisoformat(ingested_at) if ingested_at else at
    return (event_id, at, subscriber, service, None, action, Decimal(amount) if amount else None, arrived)


def revenue(spark, store):
    rows = spark.read.parquet(f"{store}/service_revenue").collect()
    return {r.created_at.date(): r.revenue for r in rows}


def test_late_events_and_skipped_days_reach_the_store(spark, scratch):
    store = f"{scratch}/rollups"
    early = [event(1, "2024-03-01 10:00:00", "1.00"), event(2, "2024-01-05 10:00:00", "5.00")]
    # Event 3 belongs to a day that is already stored; event 4 to a day without a run; 1 is sent again.
    later = [
        event(3, "2024-03-01 11:00:00", "10.00", "2024-03-03 09:00:00"),
        event(4, "2024-03-02 10:00:00", "100.00"),
        event(5, "2024-03-03 10:00:00", "1000.00"),
        event(1, "2024-03-01 10:00:00", "1.00", "2024-03-03 12:00:00"),
    ]
    frame = lambda rows: spark.createDataFrame(rows, SUBSCRIPTION_EVENTS)
    jobs.bring_up_to_date(spark, frame(early), store, FIRST, LAST)
    jobs.bring_up_to_date(spark, frame(early + later), store, FIRST, LAST)
    expected = {
        dt.date(2024, 1, 5): Decimal("5.00"), dt.date(2024, 3, 1): Decimal("11.00"),
        dt.date(2024, 3, 2): Decimal("100.00"), dt.date(2024, 3, 3): Decimal("1000.00"),
    }
    assert revenue(spark, store) == expected
    # A report for an earlier year needs days that the store has not covered yet.
    old = event(6, "2022-06-01 10:00:00", "7.00")
    jobs.bring_up_to_date(spark, frame([*early, *later, old]), store, dt.date(2022, 1, 1), dt.date(2023, 12, 31))
    assert revenue(spark, store) == {**expected, dt.date(2022, 6, 1): Decimal("7.00")}


def test_catch_up_reports_the_days_that_gained_events(spark, scratch):
    since = dt.datetime(2024, 3, 2)
    rows = [
        event(1, "2024-03-01 10:00:00", "1.00"),
        event(1, "2024-03-01 10:00:00", "1.00", "2024-03-05 10:00:00"),
        event(2, "2024-02-01 10:00:00", "2.00"),
        event(3, "2024-02-01 11:00:00", "-0.50", "2024-03-04 10:00:00", "REGISTER", 2),
    ]
    raw = spark.createDataFrame(rows, SUBSCRIPTION_EVENTS)
    jobs.backfill(spark, raw.where("ingested_at < timestamp_ntz'2024-03-02'"), scratch, FIRST, LAST)
    got = [tuple(r) for r in jobs.catch_up(spark, raw, scratch, since).collect()]
    assert got == [(dt.date(2024, 2, 1), 1, 1, 0, Decimal("1.50"), 2, Decimal("2.00"))]
    assert revenue(spark, scratch) == {dt.date(2024, 2, 1): Decimal("1.50"), dt.date(2024, 3, 1): Decimal("1.00")}


def test_estimated_subscribers_on_small_and_large_days(spark):
    ids = spark.range(5010).select(
        F.col("id").alias("event_id"),
        F.when(F.col("id") < 10, F.lit("2024-03-01")).otherwise(F.lit("2024-03-02")).cast("timestamp_ntz").alias("ts"),
        F.col("id").alias("subscriber_id"), F.lit("A").alias("service_name"), F.lit("renew").alias("action"),
        F.lit(1).cast("decimal(18,2)").alias("amount"), F.lit("2024-03-02").cast("timestamp_ntz").alias("ingested_at"),
    )
    got = {r.created_at.day: r.abonnement_estimate for r in rollups.daily_revenue_estimate(rollups.events_for(ids)).collect()}
    assert got[1] == 10 and abs(got[2] - 5000) < 100


def test_condition_comes_before_the_dedupe(spark):
    events = spark.createDataFrame([], SUBSCRIPTION_EVENTS)
    plan = rollups.events_for(events, only=REGISTERED)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("lower(action") > plan.index("Window")


def test_churn_counts_a_day_that_ends_off(spark):
    rows = [
        event(1, "2024-02-10 10:00:00", None, action="register"),
        event(2, "2024-03-05 10:00:00", None, action="cancel"),
        event(3, "2024-03-06 10:00:00", None, action="cancel"),
        event(4, "2024-03-07 10:00:00", None, action="register"),
        event(5, "2024-03-07 11:00:00", None, action="cancel"),
    ]
    services = spark.createDataFrame([("A", 1)], "service_name string, status int")
    churn = event_reports.subscriber_churn(spark.createDataFrame(rows, SUBSCRIPTION_EVENTS), services)
    assert [(r.day.day, r.quantity) for r in churn.where("quantity > 0").collect()] == [(5, 1)]
    assert churn.count() == 31


def test_grid_of_many_services(spark):
    names = spark.range(1001).select(F.format_string("s%04d", "id").alias("service_name"), F.lit(1).alias("status"))
    daily = names.select(F.lit(dt.date(2024, 3, 1)).alias("day"), "service_name", F.lit(2).cast("long").alias("quantity"))
    wide = subscribers.legacy_wide_grid(daily, services=names)
    assert len(wide.columns) == 1002 and wide.first()["s1000"] == 2


def test_key_check_of_a_stored_table(spark):
    table = spark.createDataFrame([(Decimal(1),), (Decimal(2),), (Decimal(2),), (None,)], "serial_number decimal(38,0)")
    got = {(r.serial_number, r.n, r.reason) for r in table_key_check(table).collect()}
    assert got == {(Decimal(2), 2, "repeated_key"), (None, 1, "missing_key")}
