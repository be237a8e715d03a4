"""Physical plans: filters reach the scan, facts are scanned once, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from daytally import runs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(text: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*{table}\.parquet\]", text))


def test_year_range_reaches_the_scan(spark, sf0001):
    text = plan(runs.daily_revenue(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at,2024-01-01T00:00\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(created_at,2025-01-01T00:00\)", text)


def test_month_range_reaches_the_scan(spark, sf0001):
    text = plan(runs.subscriber_base_by_day(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at,2024-03-01T00:00\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(created_at,2024-04-01T00:00\)", text)


def test_channel_comparison_scans_facts_once(spark, sf0001):
    text = plan(runs.channel_comparison(spark, sf0001))
    assert scans(text, "channel_report_by_day") == 1


def test_dedupe_reads_only_needed_columns(spark, sf0001):
    text = plan(runs.late_event_days(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "amount" not in schema and "channel" not in schema
    text = plan(runs.events_new_registrations_report(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    event_schema = [s for s in schemas if "event_id" in s][0]
    assert "amount" not in event_schema


@pytest.mark.parametrize(
    "name",
    ["revenue_calendar", "pl02_service_revenue_report", "events_subscriber_base_report", "employee_batch_validation", "open_accounts"],
)
def test_no_python_udf(spark, sf0001, name):
    text = plan(getattr(runs, name)(spark, sf0001))
    assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
