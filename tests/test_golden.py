"""Golden tests on small hand-made tables.

The rows cover leap days, month boundaries, zero divisors, a rounding tie,
merged service names, inactive and unknown names, and NULLs. The report date
is 2024-03-01, so the day before is a leap day in the previous month.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.labels import day_label_sort_key
from daytally.plans import revenue, subscribers

RD = dt.date(2024, 3, 1)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")


@pytest.fixture(scope="module")
def revenue_rows(spark):
    rows = [
        (ts("2023-03-01 10:00:00"), D("80.00"), 4),
        (ts("2024-01-31 23:59:59"), D("100.00"), 3),
        (ts("2024-02-29"), D("50.00"), 0),
        (ts("2024-02-29 12:00:00"), D("25.50"), None),
        (ts("2024-03-01 08:00:00"), D("200.00"), 4),
        (ts("2024-03-01 09:00:00"), None, 4),
        (None, D("999.00"), 1),
    ]
    return spark.createDataFrame(rows, schemas.REVENUE_VAS)


def test_daily_revenue_has_every_day(spark, revenue_rows):
    out = {r.day: r for r in revenue.daily_revenue(spark, revenue_rows, 2024).collect()}
    assert len(out) == 366
    nonzero = {d: r.revenue for d, r in out.items() if r.revenue != 0}
    assert nonzero == {dt.date(2024, 1, 31): D("100.00"), dt.date(2024, 2, 29): D("75.50"), dt.date(2024, 3, 1): D("200.00")}
    assert out[dt.date(2024, 2, 29)].month == "02"
    assert len(revenue.daily_revenue(spark, revenue_rows, 2023).collect()) == 365


def test_monthly_arpu_is_ratio_of_sums(spark, revenue_rows):
    out = {r.month: (r.revenue, r.arpu) for r in revenue.monthly_revenue_arpu(spark, revenue_rows, 2024).collect()}
    assert len(out) == 12
    assert out[1] == (D("100.00"), D("33.333333"))
    assert out[2] == (D("75.50"), D("0"))
    assert out[3] == (D("200.00"), D("25"))
    assert out[12] == (D("0"), D("0"))


def test_calendar_keeps_missing_days_null(spark, revenue_rows):
    cal = {r.month: r for r in revenue.revenue_calendar(spark, revenue_rows, 2024).collect()}
    assert cal[2].d29 == D("75.50") and cal[2].d30 is None and cal[2].d31 is None
    assert cal[4].d31 is None and cal[4].d30 == 0
    two = {(r.year, r.month): r for r in revenue.revenue_two_year_calendar(spark, revenue_rows, RD).collect()}
    assert len(two) == 24
    assert two[(2023, 2)].d29 is None and two[(2024, 2)].d29 == D("75.50")
    assert two[(2023, 3)].d01 == D("80.00") and two[(2023, 3)].arpu == D("20")


def test_month_summary_clamps_to_shorter_month(spark, revenue_rows):
    row = revenue.revenue_month_summary(revenue_rows, dt.date(2024, 3, 31)).first()
    assert row.revenue_mtd == D("200.00") and row.revenue_prev_mtd == D("75.50")
    assert row.delta == D("124.50") and row.percent_change == D("164.90")
    first = revenue.revenue_month_summary(revenue_rows, RD).first()
    assert first.revenue_prev_mtd == D("0.00") and first.percent_change == D("100")


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [("FISH_BUY", 1), ("FISH_HUNTER", 0), ("GAME", 1), ("GAME", 1), ("IDLE", 1), ("OLD", 0), ("X" * 120, 1), ("NUL", None)]
    return spark.createDataFrame(rows, schemas.VAS_SERVICES)


def _facts(spark, rows):
    return spark.createDataFrame([(n, ts(t), q) for n, t, q in rows], schemas.SERVICE_DAILY_FACTS)


def test_active_services_merge_and_cut(spark, catalogue):
    names = sorted(r.service_name for r in subscribers.active_services(catalogue).collect())
    assert names == ["FISH_BUY_HUNTER", "GAME", "IDLE", "X" * 100]


def test_service_sheets(spark, catalogue):
    base = _facts(spark, [
        ("FISH_BUY", "2024-03-01", 10),
        ("FISH_HUNTER", "2024-03-01", 5),
        ("GAME", "2024-03-31 23:59:59", 7),
        ("GAME", "2024-02-29", 99),
        ("OLD", "2024-03-01", 3),
        ("GHOST", "2024-03-02", 4),
        ("GAME", "2024-03-02", None),
    ])
    out = subscribers.facts_by_day(base, catalogue, RD).collect()
    assert len(out) == 31 * 4
    nonzero = {(r.day.day, r.service_name): r.quantity for r in out if r.quantity}
    assert nonzero == {(1, "FISH_BUY_HUNTER"): 15, (31, "GAME"): 7}
    grid = {r.service_name: r for r in subscribers.service_day_matrix(subscribers.facts_by_day(base, catalogue, RD), RD).collect()}
    assert grid["GAME"].d31 == 7 and grid["IDLE"].d01 == 0
    feb = subscribers.service_day_matrix(subscribers.facts_by_day(base, catalogue, dt.date(2024, 2, 10)), dt.date(2024, 2, 10))
    assert feb.columns[-1] == "d29"
    assert {r.service_name: r.d29 for r in feb.collect()}["GAME"] == 99


def test_transpose_twice_gives_the_wide_grid_back(spark, catalogue):
    base = _facts(spark, [("GAME", "2024-03-05", 3), ("IDLE", "2024-03-06", 2)])
    daily = subscribers.facts_by_day(base, catalogue, RD)
    wide = subscribers.legacy_wide_grid(daily, RD)
    flipped = subscribers.transpose_grid(wide)
    matrix = subscribers.service_day_matrix(daily, RD)
    assert sorted(flipped.collect()) == sorted(matrix.select(*flipped.columns).collect())
    back = subscribers.transpose_grid_back(flipped)
    assert sorted(back.collect()) == sorted(wide.select(*back.columns).collect())


@pytest.fixture(scope="module")
def channel_tables(spark):
    dims = spark.createDataFrame([("APP", 1), ("SMS", 1), ("USSD", 1), ("WEB", 1), ("OFF", 0), ("SMS", 1)], schemas.VAS_CHANNELS)
    facts = spark.createDataFrame(
        [(c, ts(t), q) for c, t, q in [
            ("APP", "2024-03-01", 31), ("APP", "2024-02-29", 32), ("APP", "2024-03-20", 9), ("APP", "2024-02-01", 16),
            ("SMS", "2024-03-01", 5), ("USSD", "2024-02-29", 4), ("OFF", "2024-03-01", 8), ("sms", "2024-03-01", 50),
            (None, "2024-03-01", 7), ("APP", "2024-03-01", None),
        ]],
        schemas.CHANNEL_REPORT_BY_DAY,
    )
    return facts, dims


def test_day_label_order(spark):
    labels = ["10", "2", "Lũy kế tới ngày", "n/a", "01", "Lũy kế Tháng"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    ordered = df.orderBy(day_label_sort_key("label").asc_nulls_last(), F.col("label")).collect()
    assert [r.label for r in ordered] == ["01", "2", "10", "Lũy kế Tháng", "Lũy kế tới ngày", "n/a"]


def test_service_revenue_in_january_compares_with_december(spark):
    from daytally.plans.service_revenue import service_revenue_comparison

    services = spark.createDataFrame([("GAME", 1), ("FISH_HUNTER", 1)], schemas.VAS_SERVICES)
    daily = spark.createDataFrame(
        [
            ("GAME", ts("2023-12-05"), D("10.00")),
            ("GAME", ts("2024-01-05"), D("15.00")),
            ("GAME", ts("2023-01-06"), D("5.00")),
            ("GAME", ts("2024-01-20"), D("1.00")),
            ("FISH_BUY", ts("2024-02-29"), D("2.00")),
        ],
        "service_name string, created_at timestamp_ntz, revenue decimal(18,2)",
    )
    rows = {(r.service_name, r.specific_day): r for r in service_revenue_comparison(daily, services, dt.date(2024, 1, 10)).collect()}
    assert len(rows) == 2 * 33
    day5 = rows[("GAME", "5")]
    assert (day5.position, day5.cur_01, day5.prev_12, day5.mom_delta, day5.mom_pct) == (5, D("15.00"), D("10.00"), D("5.00"), D("50.00"))
    assert (day5.prev_01, day5.yoy_pct) == (D("0.00"), D("100"))
    to_date = rows[("GAME", "Lũy kế tới ngày")]
    assert (to_date.position, to_date.cur_01, to_date.prev_12, to_date.prev_01, to_date.yoy_pct) == (33, D("15.00"), D("10.00"), D("5.00"), D("200.00"))
    month = rows[("GAME", "Lũy kế Tháng")]
    assert (month.position, month.cur_01) == (32, D("16.00"))
    merged = rows[("FISH_BUY_HUNTER", "29")]
    assert merged.cur_02 == D("2.00") and merged.prev_02 is None
