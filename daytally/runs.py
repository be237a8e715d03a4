"""Ready-to-run reports over the standard tables under one root folder.

Each function takes a Spark session and the folder holding the input tables
(``<root>/<table>.parquet``), reads what it needs with the declared schemas,
and returns the report as a DataFrame. Reports for a date take it as
``report_date`` (2024-03-01 unless given); the others cover 2024 or the rollup
span 2023-01-01 to 2024-12-31. Jobs that write outputs put them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.events import CANCELLED, CHANGED, REGISTERED
from daytally.plans import activation, attribution, channels, controls, employee_files, event_reports, jobs
from daytally.plans import employee_history as history
from daytally.plans import employees
from daytally.plans import name_matches, payers, periods, retention, revenue, rollups, service_revenue, subscribers, usage
from daytally.plans.subscribers import DEFAULT_REPORT_DATE
from daytally.schemas import CRM_CUSTOMERS, EMPLOYEES
from daytally.session import job_folder, run_folder
from daytally.sources.csv import read_csv
from daytally.sources.sinks import export_table, replace_table
from daytally.sources.tables import read_table

Date = dt.date | str
CATCH_UP_SINCE = dt.datetime(2024, 12, 1)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue(spark, read_table(spark, root, "revenue_vas"))


def monthly_revenue_arpu(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_arpu(spark, read_table(spark, root, "revenue_vas"))


def revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_calendar(spark, read_table(spark, root, "revenue_vas"))


def revenue_two_year_calendar(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_two_year_calendar(spark, read_table(spark, root, "revenue_vas"))


def revenue_month_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_month_summary(read_table(spark, root, "revenue_vas"))


def active_services(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.active_services(read_table(spark, root, "vas_services"))


def service_day_scaffold(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.service_day_scaffold(read_table(spark, root, "vas_services"))


def _sheet(spark: SparkSession, root: str, table: str) -> DataFrame:
    return subscribers.facts_by_day(read_table(spark, root, table), read_table(spark, root, "vas_services"))


def subscriber_base_by_day(spark: SparkSession, root: str) -> DataFrame:
    return _sheet(spark, root, "accumulate_by_day")


def new_registrations_by_day(spark: SparkSession, root: str) -> DataFrame:
    return _sheet(spark, root, "new_register_by_day")


def cancellations_by_day(spark: SparkSession, root: str) -> DataFrame:
    return _sheet(spark, root, "cancle_by_day")


def subscriber_base_matrix(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.service_day_matrix(subscriber_base_by_day(spark, root))


def new_registrations_matrix(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.service_day_matrix(new_registrations_by_day(spark, root))


def cancellations_matrix(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.service_day_matrix(cancellations_by_day(spark, root))


def subscriber_grid_transpose(spark: SparkSession, root: str) -> DataFrame:
    services = read_table(spark, root, "vas_services")
    wide = subscribers.legacy_wide_grid(subscriber_base_by_day(spark, root), DEFAULT_REPORT_DATE, services)
    return subscribers.transpose_grid(wide, DEFAULT_REPORT_DATE)


def channel_comparison(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_comparison(
        read_table(spark, root, "channel_report_by_day"), read_table(spark, root, "vas_channels")
    )


def channel_comparison_reference_zero(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_comparison(
        read_table(spark, root, "channel_report_by_day"),
        read_table(spark, root, "vas_channels"),
        month_zero_base=0,
    )


def unusual_revenue_days(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return revenue.unusual_days(spark, read_table(spark, root, "revenue_vas"), year)


# Event log: cleaning, rollups and the reports computed from events.


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscription_events")


def clean_subscription_events(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "clean_subscription_events")
    return jobs.write_clean_events(spark, _events(spark, root), f"{out}/events", f"{out}/quarantine")


def _stored(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    return jobs.store_rollup(spark, df, f"{run_folder(spark, job)}/rollup")


def rollup_new_registrations(spark: SparkSession, root: str) -> DataFrame:
    events = rollups.events_for(_events(spark, root), only=REGISTERED)
    return _stored(spark, "rollup_new_registrations", rollups.new_registrations(events))


def rollup_cancellations(spark: SparkSession, root: str) -> DataFrame:
    events = rollups.events_for(_events(spark, root), only=CANCELLED)
    return _stored(spark, "rollup_cancellations", rollups.cancellations(events))


def rollup_channels(spark: SparkSession, root: str) -> DataFrame:
    events = rollups.events_for(_events(spark, root), only=REGISTERED)
    return _stored(spark, "rollup_channels", rollups.channel_registrations(events))


def rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    events = rollups.events_for(_events(spark, root))
    return _stored(spark, "rollup_revenue", rollups.daily_revenue(events))


def rollup_service_revenue(spark: SparkSession, root: str) -> DataFrame:
    events = rollups.events_for(_events(spark, root))
    return _stored(spark, "rollup_service_revenue", rollups.service_revenue(events))


def rollup_subscriber_base(spark: SparkSession, root: str) -> DataFrame:
    events = rollups.events_until(_events(spark, root), only=CHANGED)
    return _stored(spark, "rollup_subscriber_base", rollups.subscriber_base(events))


def rollup_revenue_approx(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_revenue_estimate(rollups.events_for(_events(spark, root)))


def late_event_days(spark: SparkSession, root: str) -> DataFrame:
    return rollups.late_event_days(_events(spark, root))


def rollup_refresh_day(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return jobs.refresh_day(spark, _events(spark, root), f"{job_folder(spark, 'day_rollups', root)}", report_date)


def rollup_catch_up(spark: SparkSession, root: str, since: dt.datetime = CATCH_UP_SINCE) -> DataFrame:
    """Fill a store with the events that arrived before ``since``, then bring it up to date."""
    raw = _events(spark, root)
    store = f"{run_folder(spark, 'rollup_catch_up')}/rollups"
    earlier = raw.where(F.col("ingested_at") < F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
    jobs.backfill(spark, earlier, store, rollups.SPAN_START, rollups.SPAN_END)
    # Events outside the span of the reports have their days as well.
    return jobs.catch_up(spark, raw, store, since, dt.date(1900, 1, 1), dt.date(2200, 1, 1))


def events_new_registrations_report(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.new_registrations_report(_events(spark, root), read_table(spark, root, "vas_services"))


def events_cancellations_report(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.cancellations_report(_events(spark, root), read_table(spark, root, "vas_services"))


def events_subscriber_base_report(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.subscriber_base_report(_events(spark, root), read_table(spark, root, "vas_services"))


def events_channel_comparison(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.channel_comparison(_events(spark, root), read_table(spark, root, "vas_channels"))


def events_revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    return event_reports.revenue_calendar(spark, _events(spark, root))


# Report files for one date (PL01 to PL04) and the whole daily run.


def pl01_revenue_report(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return jobs.pl01_report(spark, root, job_folder(spark, "reports", root), report_date)


def pl02_service_revenue_report(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    rollup_store, reports = job_folder(spark, "pl02_rollups", root), job_folder(spark, "reports", root)
    return jobs.pl02_report(
        spark, _events(spark, root), read_table(spark, root, "vas_services"), rollup_store, reports, report_date
    )


def pl03_subscriber_report(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return jobs.pl03_report(spark, root, job_folder(spark, "reports", root), report_date)


def pl04_channel_report(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return jobs.pl04_report(spark, root, job_folder(spark, "reports", root), report_date)


def daily_report_run(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return jobs.daily_report_run(spark, root, job_folder(spark, "daily_report_run", root), report_date)


def subscriber_churn_by_day(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return event_reports.subscriber_churn(_events(spark, root), read_table(spark, root, "vas_services"), report_date)


def subscriber_retention(spark: SparkSession, root: str, last_month: Date = retention.LAST_MONTH) -> DataFrame:
    return retention.subscriber_retention(_events(spark, root), last_month)


def revenue_by_winning_channel(spark: SparkSession, root: str) -> DataFrame:
    return attribution.revenue_by_winning_channel(_events(spark, root))


def service_peak_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Store the subscription periods, then find each service's peak from them."""
    path = f"{run_folder(spark, 'subscription_periods')}/periods"
    replace_table(periods.subscription_periods(_events(spark, root)), path)
    return periods.peak_subscribers(spark.read.parquet(path))


def distinct_payers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of payers per day, then answer days, months and years from these."""
    path = f"{run_folder(spark, 'daily_payers')}/payers"
    replace_table(payers.daily_payers(_events(spark, root)), path)
    return payers.payers_by_period(spark.read.parquet(path))


def registration_totals(spark: SparkSession, root: str) -> DataFrame:
    return usage.registration_totals(_events(spark, root))


def services_held_together(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return usage.services_held_together(_events(spark, root), report_date)


def service_revenue_listing(spark: SparkSession, root: str) -> DataFrame:
    return service_revenue.service_revenue_listing(read_table(spark, root, "service_revenue_daily_data_export"))


# Controls: stored tables against the event log and the catalogues.


def rollup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    stored = ("revenue_vas", "new_register_by_day", "cancle_by_day", "channel_report_by_day")
    return controls.rollup_reconciliation(_events(spark, root), *[read_table(spark, root, name) for name in stored])


def unreported_facts(spark: SparkSession, root: str, report_date: Date = DEFAULT_REPORT_DATE) -> DataFrame:
    return controls.unreported_facts(
        {sheet: read_table(spark, root, table) for sheet, table in subscribers.SHEETS},
        read_table(spark, root, "channel_report_by_day"),
        read_table(spark, root, "vas_services"),
        read_table(spark, root, "vas_channels"),
        report_date,
    )


def catalogue_name_matches(spark: SparkSession, root: str) -> DataFrame:
    named = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name"))
    facts = _events(spark, root).select(F.inline(F.array(named("service", "service_name"), named("channel", "channel"))))
    for _, table in subscribers.SHEETS:
        facts = facts.unionByName(read_table(spark, root, table).select(named("service", "service_name").alias("n")).select("n.*"))
    facts = facts.unionByName(read_table(spark, root, "channel_report_by_day").select(named("channel", "channel").alias("n")).select("n.*"))
    services = read_table(spark, root, "vas_services").select(F.lit("service").alias("kind"), F.col("service_name").alias("name"))
    sales = read_table(spark, root, "vas_channels").select(F.lit("channel").alias("kind"), F.col("channel").alias("name"))
    return name_matches.catalogue_matches(facts, services.unionByName(sales))


# Table upkeep: activation and the employee CSV load.


def pending_customers(spark: SparkSession, root: str) -> DataFrame:
    return activation.pending_customers(read_table(spark, root, "crm_customers"))


def open_accounts(spark: SparkSession, root: str) -> DataFrame:
    return activation.open_accounts(read_table(spark, root, "crm_customers"), read_table(spark, root, "accounts"))


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return activation.duplicate_accounts(read_table(spark, root, "accounts"))


def account_repair(spark: SparkSession, root: str) -> DataFrame:
    accounts, customers = read_table(spark, root, "accounts"), read_table(spark, root, "crm_customers")
    return activation.repair_accounts(spark, accounts, customers, run_folder(spark, "account_repair"))


def customer_activation(spark: SparkSession, root: str) -> DataFrame:
    return activation.run_activation(
        spark,
        read_table(spark, root, "crm_customers"),
        read_table(spark, root, "accounts"),
        run_folder(spark, "customer_activation"),
        dt.datetime.now().replace(microsecond=0),
    )


def customer_export(spark: SparkSession, root: str) -> DataFrame:
    path = export_table(read_table(spark, root, "crm_customers"), f"{run_folder(spark, 'customer_export')}/crm_customers")
    return read_csv(spark, path, CRM_CUSTOMERS)


def employee_batch_validation(spark: SparkSession, root: str) -> DataFrame:
    return employees.batch_validation(read_table(spark, root, "employee_feed"))


def employee_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return employees.key_violations(read_table(spark, root, "employee_feed"))


def employee_csv_load(spark: SparkSession, root: str) -> DataFrame:
    return employees.run_load(
        spark,
        read_table(spark, root, "employees"),
        read_table(spark, root, "employee_feed"),
        run_folder(spark, "employee_csv_load"),
    )


def employee_table_key_check(spark: SparkSession, root: str) -> DataFrame:
    return employees.table_key_check(read_table(spark, root, "employees_snapshot", EMPLOYEES))


def employee_file_staging(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "employee_files")
    return employee_files.stage_files(spark, files, job_folder(spark, "employee_file_staging", root))


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    stored = history.opening_history(read_table(spark, root, "employees"))
    return history.load_history(spark, stored, read_table(spark, root, "employee_files"), run_folder(spark, "employee_history"))
