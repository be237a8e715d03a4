"""Jobs that store their results: rollups, the cleaned log and the reports.

Stored rollups are partitioned by calendar day (``day=yyyy-MM-dd`` folders),
so a report that reads a month prunes to that month's folders, and one day can
be recomputed by overwriting just its folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import as_date, in_days
from daytally.operators.events import EVENT_COLUMNS
from daytally.plans import channels, revenue, rollups, service_revenue, subscribers
from daytally.sources.sinks import replace_partitions, write_report
from daytally.sources.tables import read_table

# The event rollups a daily run refreshes, with the columns each one stores.
EVENT_ROLLUPS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "new_register": (rollups.new_registrations, ("service_name", "created_at", "quantity")),
    "cancel": (rollups.cancellations, ("service_name", "created_at", "quantity")),
    "channel": (rollups.channel_registrations, ("channel", "created_at", "quantity")),
    "revenue": (rollups.daily_revenue, ("created_at", "revenue", "abonnement")),
    "service_revenue": (rollups.service_revenue, ("service_name", "created_at", "revenue")),
}

# What the event rollups read of an event.
ROLLUP_INPUT = ("day", "act", "service_name", "channel", "subscriber_id", "amount", "ingested_at")


def by_day_files(df: DataFrame) -> DataFrame:
    """Group rows of one day into few write tasks before a partitioned write.

    For event-scale data: the rebalance hint shuffles on ``day`` into at
    least one partition per core, and adaptive execution splits any
    partition larger than its advisory size, so a busy day is written by
    several tasks while a quiet one stays in one file.
    """
    return df.hint("rebalance", df.sparkSession.sparkContext.defaultParallelism, "day")


def rollup_by_day_files(df: DataFrame) -> DataFrame:
    """Spread rows over all cores, whole days per task, before a partitioned write.

    Meant for data where one day is small: an aggregated rollup (at most one
    row per key and day) or one micro-batch of events. Spreading days over
    the cluster's parallelism keeps each task's number of day folders (and
    files) small.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "day")


def store_by_day(df: DataFrame, path: str, ts_col: str = "created_at") -> None:
    """Replace the rollup at ``path`` with ``df``, partitioned by calendar day."""
    rollup_by_day_files(df.withColumn("day", F.to_date(ts_col))).write.mode("overwrite").partitionBy("day").parquet(path)


def read_by_day(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def store_rollup(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store a rollup partitioned by day and return it as stored."""
    store_by_day(df, path)
    return read_by_day(spark, path, df.columns)


def write_clean_events(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the cleaned log partitioned by event day, and the left-out rows.

    Both writes replace earlier output, and the choice of the kept row is
    deterministic, so a rerun gives the same tables.
    """
    clean, quarantine = rollups.clean_events(raw)
    by_day_files(clean).write.mode("overwrite").partitionBy("day").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path).select(*EVENT_COLUMNS)


@contextmanager
def events_read_once(raw: DataFrame, first: dt.date, last: dt.date) -> Iterator[DataFrame]:
    """Distinct events of the days ``first`` to ``last``, held on the executors while several rollups read them.

    What a lost executor held is worked out again from the log.
    """
    events = rollups.events_for(raw, first, last).select(*ROLLUP_INPUT).persist(StorageLevel.DISK_ONLY)
    try:
        yield events
    finally:
        events.unpersist()


def refresh_day(spark: SparkSession, raw: DataFrame, store_root: str, day: dt.date | str) -> DataFrame:
    """Recompute one day of each event rollup and replace only that day's folder.

    The day's folder is overwritten even when the day now has no rows, so a
    stale day never survives; other days are not touched. Returns the day's
    rows of the four reported rollups as ``rollup, name, created_at,
    quantity, revenue``.
    """
    day = as_date(day)
    with events_read_once(raw, day, day) as events:
        for name, (fn, cols) in EVENT_ROLLUPS.items():
            fn(events, day, day).select(*cols).write.mode("overwrite").parquet(f"{store_root}/{name}/day={day.isoformat()}")
    return day_rows(spark, store_root, day)


def _side_by_side(job: Callable[[str], None]) -> None:
    """Run ``job`` for every event rollup at once: most of the time goes into moving many small day files."""
    with ThreadPoolExecutor(len(EVENT_ROLLUPS)) as pool:
        list(pool.map(job, EVENT_ROLLUPS))


def backfill(spark: SparkSession, raw: DataFrame, store_root: str, first: dt.date, last: dt.date) -> None:
    """Store every event rollup anew for the days ``first`` to ``last``, from one read of the log."""
    with events_read_once(raw, first, last) as events:
        # Fills the held table, which jobs that start together would each begin to work out.
        events.count()

        def store(name: str) -> None:
            fn, cols = EVENT_ROLLUPS[name]
            store_by_day(fn(events, first, last).select(*cols), f"{store_root}/{name}")

        _side_by_side(store)


def catch_up(
    spark: SparkSession,
    raw: DataFrame,
    store_root: str,
    since: dt.datetime,
    first: dt.date = rollups.SPAN_START,
    last: dt.date = rollups.SPAN_END,
) -> DataFrame:
    """Refresh the stored rollups of every day that gained events since ``since``.

    The store holds the events that arrived before ``since``. A day counts if an
    event of it arrived later for the first time; other days are left untouched,
    and a rerun gives the same store. Returns one row per refreshed day: its new
    events, and registrations, cancellations, revenue and charged subscribers of
    all its events, with the revenue of the earlier ones for comparison.
    """
    arrived = F.col("ingested_at") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    touched = raw.where(arrived & in_days("ts", first, last)).select(F.to_date("ts").alias("day")).distinct()
    days = sorted(row.day for row in touched.collect())
    span = (days[0], days[-1]) if days else (first, first)
    is_action = lambda act: F.count_if(F.col("act") == act)
    amount = F.coalesce(F.col("amount"), F.lit(0))
    path = f"{store_root}/caught_up"
    with events_read_once(raw.where(F.to_date("ts").isin(days)), *span) as events:
        counted = events.groupBy("day").agg(
            F.count_if(arrived).alias("new_events"),
            is_action("register").alias("registrations"),
            is_action("cancel").alias("cancellations"),
            F.sum(amount).cast(rollups.REVENUE).alias("revenue"),
            F.count_distinct(F.when(F.col("amount").isNotNull(), F.col("subscriber_id"))).alias("abonnement"),
            F.sum(F.when(arrived, F.lit(0)).otherwise(amount)).cast(rollups.REVENUE).alias("revenue_before"),
        ).where("new_events > 0")
        counted.write.mode("overwrite").parquet(path)
        summary = spark.read.parquet(path)
        gained = [row.day for row in summary.select("day").collect()]

        def refresh(name: str) -> None:
            fn, cols = EVENT_ROLLUPS[name]
            rows = fn(events.where(F.col("day").isin(gained)), *span).select(*cols).withColumn("day", F.to_date("created_at"))
            replace_partitions(rollup_by_day_files(rows), f"{store_root}/{name}", ["day"])

        if gained:
            _side_by_side(refresh)
    return summary


def bring_up_to_date(spark: SparkSession, raw: DataFrame, store_root: str, first: dt.date, last: dt.date) -> None:
    """Make the store hold the rollups of ``first`` to ``last`` from all events that have arrived.

    ``store_root/state`` records which days the store covers and up to which
    arrival. Days beyond that are backfilled; otherwise only days that gained
    events since then are refreshed, however long ago the last run was.
    """
    state_path = f"{store_root}/state"
    newest = raw.agg(F.max("ingested_at")).first()[0]
    state = stored_rollup(spark, state_path, ("first", "last", "arrived"))
    state = state.first() if state is not None else None
    if state is None or state.arrived is None or first < state.first or last > state.last:
        first, last = (min(first, state.first), max(last, state.last)) if state else (first, last)
        backfill(spark, raw, store_root, first, last)
    else:
        first, last = state.first, state.last
        catch_up(spark, raw, store_root, state.arrived, first, last)
    schema = "first date, last date, arrived timestamp_ntz"
    spark.createDataFrame([(first, last, newest)], schema).write.mode("overwrite").parquet(state_path)


def day_rows(spark: SparkSession, store_root: str, day: dt.date) -> DataFrame:
    """The stored rows of one day of the four reported rollups, in one table."""
    none_rev = F.lit(None).cast("decimal(38,2)")

    def part(name: str) -> DataFrame:
        return spark.read.parquet(f"{store_root}/{name}").where(F.col("day") == F.lit(day))

    return (
        part("new_register").select(F.lit("new_register").alias("rollup"), F.col("service_name").alias("name"), "created_at", "quantity", none_rev.alias("revenue"))
        .unionByName(part("cancel").select(F.lit("cancel").alias("rollup"), F.col("service_name").alias("name"), "created_at", "quantity", none_rev.alias("revenue")))
        .unionByName(part("channel").select(F.lit("channel").alias("rollup"), F.col("channel").alias("name"), "created_at", "quantity", none_rev.alias("revenue")))
        .unionByName(part("revenue").select(F.lit("revenue").alias("rollup"), F.lit(None).cast("string").alias("name"), "created_at", F.col("abonnement").alias("quantity"), F.col("revenue").cast("decimal(38,2)")))
    )


def pl01_report(spark: SparkSession, root: str, out_root: str, report_date: dt.date | str) -> DataFrame:
    """Write PL01 (two-year revenue calendar) for ``report_date``; return it as written."""
    rd = as_date(report_date)
    df = revenue.revenue_two_year_calendar(spark, read_table(spark, root, "revenue_vas"), rd)
    write_report(df, out_root, "PL01", rd)
    return spark.read.parquet(f"{out_root}/PL01/report_date={rd.isoformat()}")


def pl02_span(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """The two calendar years PL02 covers: the report year and the year before."""
    return dt.date(report_date.year - 1, 1, 1), dt.date(report_date.year, 12, 31)


def store_service_revenue(spark: SparkSession, raw: DataFrame, store_root: str, report_date: dt.date) -> DataFrame:
    """Store two years of service revenue from the events (the PL02 backfill)."""
    first, last = pl02_span(report_date)
    events = rollups.events_for(raw, first, last)
    return store_rollup(spark, rollups.service_revenue(events, first, last), f"{store_root}/service_revenue")


def write_pl02(spark: SparkSession, stored: DataFrame, services: DataFrame, out_root: str, report_date: dt.date) -> DataFrame:
    df = service_revenue.service_revenue_comparison(stored, services, report_date)
    write_report(df, out_root, "PL02", report_date)
    return spark.read.parquet(f"{out_root}/PL02/report_date={report_date.isoformat()}")


def pl02_report(spark: SparkSession, raw: DataFrame, services: DataFrame, store_root: str, out_root: str, report_date: dt.date | str) -> DataFrame:
    """Store two years of service revenue from the events, then write PL02."""
    rd = as_date(report_date)
    return write_pl02(spark, store_service_revenue(spark, raw, store_root, rd), services, out_root, rd)


def stored_rollup(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame | None:
    """The rollup stored at ``path``, or None when nothing is stored there yet."""
    try:
        return read_by_day(spark, path, columns)
    except AnalysisException:
        return None


def pl03_sheets(spark: SparkSession, root: str, report_date: dt.date | str) -> DataFrame:
    """``sheet, day, service_name, quantity`` for the three PL03 sheets."""
    rd = as_date(report_date)
    services = read_table(spark, root, "vas_services")
    out = None
    for sheet, table in subscribers.SHEETS:
        part = subscribers.facts_by_day(read_table(spark, root, table), services, rd).select(
            F.lit(sheet).alias("sheet"), "day", "service_name", "quantity"
        )
        out = part if out is None else out.unionByName(part)
    return out


def pl03_report(spark: SparkSession, root: str, out_root: str, report_date: dt.date | str) -> DataFrame:
    """Write the PL03 sheets (PL03/sheets) and each sheet as a grid (PL03/<sheet>).

    The long sheets are written first and the grids are built from that
    small written table, so each fact table is scanned once. Returns the
    long sheets as written.
    """
    rd = as_date(report_date)
    path = write_report(pl03_sheets(spark, root, rd), out_root, "PL03/sheets", rd)
    sheets = spark.read.parquet(path)
    for sheet, _ in subscribers.SHEETS:
        grid = subscribers.service_day_matrix(sheets.where(F.col("sheet") == sheet).drop("sheet"), rd)
        write_report(grid, out_root, f"PL03/{sheet}", rd)
    return sheets


def pl04_report(spark: SparkSession, root: str, out_root: str, report_date: dt.date | str) -> DataFrame:
    """Write PL04 (numbered channel comparison) for ``report_date``."""
    rd = as_date(report_date)
    df = channels.channel_report(read_table(spark, root, "channel_report_by_day"), read_table(spark, root, "vas_channels"), rd)
    write_report(df, out_root, "PL04", rd)
    return spark.read.parquet(f"{out_root}/PL04/report_date={rd.isoformat()}")


def daily_report_run(spark: SparkSession, root: str, work: str, report_date: dt.date | str) -> DataFrame:
    """The whole daily run: bring the event rollups up to date, then PL01 to PL04.

    The rollups live in ``work/rollups`` and are kept from one run to the next.
    A run refreshes the days that gained events since the last one, late events
    and skipped runs included, and PL02 reads two years of the stored service
    revenue. Days that the store lacks are backfilled first. Returns one row per written output: ``report, report_date,
    rows, path``. Rerunning a date replaces that date's outputs.
    """
    rd = as_date(report_date)
    raw = read_table(spark, root, "subscription_events")
    services = read_table(spark, root, "vas_services")
    store_root, out_root = f"{work}/rollups", f"{work}/reports"
    revenue_cols = EVENT_ROLLUPS["service_revenue"][1]
    first, last = pl02_span(rd)
    bring_up_to_date(spark, raw, store_root, first, last)
    stored = read_by_day(spark, f"{store_root}/service_revenue", (*revenue_cols, "day")).where(
        (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last))
    )
    outputs = {
        "PL01": pl01_report(spark, root, out_root, rd),
        "PL02": write_pl02(spark, stored.drop("day"), services, out_root, rd),
        "PL04": pl04_report(spark, root, out_root, rd),
    }
    pl03_report(spark, root, out_root, rd)
    for sheet, _ in subscribers.SHEETS:
        outputs[f"PL03/{sheet}"] = spark.read.parquet(f"{out_root}/PL03/{sheet}/report_date={rd.isoformat()}")
    rows = [(name, rd, df.count(), f"{out_root}/{name}/report_date={rd.isoformat()}") for name, df in outputs.items()]
    return spark.createDataFrame(rows, "report string, report_date date, rows long, path string")

