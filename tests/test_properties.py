"""Laws that hold between reports, and round trips through the sinks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from daytally import runs, schemas
from daytally.plans import jobs, rollups, subscribers
from daytally.sources.csv import read_csv, read_feed_files, write_csv
from daytally.sources.sinks import export_table, write_report
from daytally.sources.tables import read_jdbc, read_table, write_jdbc


def test_daily_revenue_adds_up_to_months(spark, sf001):
    daily = runs.daily_revenue(spark, sf001).groupBy(F.col("month").cast("int").alias("month")).agg(F.sum("revenue").alias("s"))
    monthly = runs.monthly_revenue_arpu(spark, sf001)
    got = {r.month: r.s for r in daily.collect()}
    assert {r.month: r.revenue for r in monthly.collect()} == got


def test_calendar_cells_add_up_to_month_revenue(spark, sf001):
    for r in runs.revenue_calendar(spark, sf001).collect():
        cells = [r[f"d{d:02d}"] for d in range(1, 32)]
        assert sum(c for c in cells if c is not None) == r.revenue


def test_matrix_cells_equal_the_long_rows(spark, sf001):
    long = {(r.service_name, r.day.day): r.quantity for r in runs.cancellations_by_day(spark, sf001).collect()}
    for r in runs.cancellations_matrix(spark, sf001).collect():
        for d in range(1, 32):
            assert r[f"d{d:02d}"] == long[(r.service_name, d)]


def test_rollup_totals_equal_distinct_events(spark, sf001):
    raw = read_table(spark, sf001, "subscription_events")
    events = rollups.events_for(raw)
    regs = events.where(F.lower("action") == "register").count()
    assert rollups.new_registrations(events).agg(F.sum("quantity")).first()[0] == regs
    by_service = rollups.service_revenue(events).groupBy("created_at").agg(F.sum("revenue").alias("r"))
    total = rollups.daily_revenue(events).select("created_at", F.col("revenue").alias("t"))
    assert by_service.join(total, "created_at", "full_outer").where(F.col("r") != F.col("t")).count() == 0


def test_estimate_within_five_percent_every_day(spark, sf001):
    exact = {r.created_at: (r.revenue, r.abonnement) for r in runs.rollup_revenue(spark, sf001).collect()}
    approx = {r.created_at: (r.revenue, r.abonnement_estimate) for r in runs.rollup_revenue_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for day, (revenue, n) in exact.items():
        assert approx[day][0] == revenue
        assert abs(approx[day][1] - n) <= 0.05 * n


def test_refresh_day_replaces_only_that_day(spark, sf001, scratch):
    raw = read_table(spark, sf001, "subscription_events")
    events = rollups.events_for(raw)
    store = f"{scratch}/rollups"
    for name, (fn, cols) in jobs.EVENT_ROLLUPS.items():
        jobs.store_by_day(fn(events).select(*cols), f"{store}/{name}")
    before = spark.read.parquet(f"{store}/new_register").where(F.col("day") != F.lit(dt.date(2024, 3, 1))).collect()
    stale = spark.createDataFrame([("STALE", dt.datetime(2024, 3, 1), 99)], "service_name string, created_at timestamp_ntz, quantity bigint")
    stale.write.mode("overwrite").parquet(f"{store}/cancel/day=2024-03-01")
    first = sorted(jobs.refresh_day(spark, raw, store, dt.date(2024, 3, 1)).collect())
    second = sorted(jobs.refresh_day(spark, raw, store, dt.date(2024, 3, 1)).collect())
    assert first == second
    assert "STALE" not in {r.name for r in first}
    after = spark.read.parquet(f"{store}/new_register").where(F.col("day") != F.lit(dt.date(2024, 3, 1))).collect()
    assert sorted(before) == sorted(after)


def test_subscriber_reports_agree(spark, sf001):
    """The event-based sheet equals the rollup of the same events, mapped and summed."""
    raw = read_table(spark, sf001, "subscription_events")
    services = read_table(spark, sf001, "vas_services")
    base = rollups.subscriber_base(rollups.events_until(raw, dt.date(2024, 3, 31)), dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    stored = base.select("service_name", "created_at", "quantity")
    sheet = subscribers.facts_by_day(stored, services)
    assert sorted(sheet.collect()) == sorted(runs.events_subscriber_base_report(spark, sf001).collect())


def test_csv_round_trip(spark, scratch):
    # Made-up customer rows with the awkward cases of the export.
    rows = [
        (1, "0", 'Quote "q", comma', None, dt.datetime(2024, 12, 1, 8, 30, 0, 123456), ""),
        (2, "0 ", "Xuân\nline", "", dt.datetime(2024, 12, 2), None),
        (3, None, "", "prepaid", dt.datetime(2024, 12, 3, 23, 59, 59, 999999), "  spaced  "),
    ]
    df = spark.createDataFrame(rows, schemas.CRM_CUSTOMERS)
    path = export_table(df, f"{scratch}/export")
    assert sorted(read_csv(spark, path, schemas.CRM_CUSTOMERS).collect()) == sorted(df.collect())
    empty = spark.createDataFrame([], schemas.CRM_CUSTOMERS)
    try:
        export_table(empty, f"{scratch}/empty")
        raise AssertionError("an empty table must not be exported")
    except ValueError:
        pass


def test_feed_files_read_as_text_fields(spark, scratch):
    # A made-up employee file in the PostgreSQL CSV convention.
    folder = f"{scratch}/feed"
    import os

    os.makedirs(folder)
    with open(f"{folder}/employees_0007.csv", "w", encoding="utf-8") as f:
        f.write('Serial Number,Company Name,Employee Markme,Description,Leave\n')
        f.write('1,Renamed,a2,,5\n3,"Gamma, ""G""",c,"",0\n')
    got = sorted(tuple(r) for r in read_feed_files(spark, folder).collect())
    assert got == [(7, None, "1", "Renamed", "a2", None, "5"), (7, None, "3", 'Gamma, "G"', "c", "", "0")]


def test_report_rerun_replaces_output(spark, scratch):
    df = spark.createDataFrame([(1, D("1.00"))], "k int, v decimal(18,2)")
    write_report(df, scratch, "PL09", dt.date(2024, 3, 1))
    write_report(df.withColumn("v", F.lit(D("2.00")).cast("decimal(18,2)")), scratch, "PL09", dt.date(2024, 3, 1))
    got = spark.read.parquet(f"{scratch}/PL09/report_date=2024-03-01").collect()
    assert [(r.k, r.v) for r in got] == [(1, D("2.00"))]


def test_jdbc_round_trip(spark, scratch):
    url = f"jdbc:derby:{scratch}/derby;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.range(1, 101).select(F.col("id").alias("ID"), (F.col("id") * 2).alias("V"))
    write_jdbc(df, url, "T", "overwrite", props)
    back = read_jdbc(spark, url, "T", props, partition_column="ID", lower_bound=1, upper_bound=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == [(i, 2 * i) for i in range(1, 101)]


def test_write_csv_keeps_nulls_apart_from_empty(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "")], "id long, s string")
    write_csv(df, f"{scratch}/c")
    assert sorted(read_csv(spark, f"{scratch}/c", df.schema).collect()) == sorted(df.collect())


def test_daily_run_reuses_the_rollup_store(spark, sf001, scratch):
    from daytally.plans.reference import reference_sql
    from helpers import assert_same_rows

    first = {r.report: r.rows for r in jobs.daily_report_run(spark, sf001, scratch, dt.date(2024, 3, 1)).collect()}
    second = {r.report: r.rows for r in jobs.daily_report_run(spark, sf001, scratch, dt.date(2024, 3, 1)).collect()}
    assert first == second and set(first) == {"PL01", "PL02", "PL04", "PL03/base", "PL03/new", "PL03/cancel"}
    pl02 = spark.read.parquet(f"{scratch}/reports/PL02/report_date=2024-03-01")
    assert_same_rows(pl02, sf001, reference_sql("pl02_service_revenue_report"))
