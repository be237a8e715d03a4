"""Control reports, retention and file staging on small hand-made tables.

All names, events and employee files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from daytally import schemas
from daytally.plans import controls, employee_files
from daytally.plans.service_revenue import service_revenue_listing


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def event(i, ts, subscriber, service, action, amount=None, channel=None, arrived="2024-06-01"):
    when = None if ts is None else at(ts)
    return (i, when, subscriber, service, channel, action, None if amount is None else D(amount), at(arrived))


def test_reconciliation_lists_only_differing_days(spark):
    events = spark.createDataFrame(
        [
            event(1, "2024-03-01 10:00", 7, "GAME", "REGISTER", "5.00", "SMS"),
            event(1, "2024-03-01 10:00", 7, "GAME", "REGISTER", "5.00", "SMS", arrived="2024-07-01"),
            event(2, "2024-03-01 11:00", 8, "GAME", "register"),
            event(3, "2024-03-02 09:00", 7, "GAME", "cancel"),
            event(4, "2024-03-02 09:00", 8, "GAME", "renew", "1.50"),
            event(5, None, 8, "GAME", "register", "9.00", "SMS"),
        ],
        schemas.SUBSCRIPTION_EVENTS,
    )
    revenue = spark.createDataFrame(
        [(at("2024-03-01"), D("5.00"), 1), (at("2024-03-02"), D("1.00"), 1), (None, D("4.00"), 1)], schemas.REVENUE_VAS
    )
    registered = spark.createDataFrame(
        [("GAME", at("2024-03-01"), 1), ("GAME", at("2024-03-01 05:00"), 1), ("OLD", at("2024-03-01"), 3)],
        schemas.SERVICE_DAILY_FACTS,
    )
    cancelled = spark.createDataFrame([("GAME", at("2024-03-02"), None)], schemas.SERVICE_DAILY_FACTS)
    channels = spark.createDataFrame([("SMS", at("2024-03-01"), 1), (None, at("2024-03-01"), 9)], schemas.CHANNEL_REPORT_BY_DAY)
    got = controls.rollup_reconciliation(events, revenue, registered, cancelled, channels).collect()
    assert sorted(tuple(r) for r in got) == [
        ("cancel", "GAME", dt.date(2024, 3, 2), D(0), D(1), D(-1)),
        ("new_register", "OLD", dt.date(2024, 3, 1), D(3), D(0), D(3)),
        ("revenue", None, dt.date(2024, 3, 2), D("1.00"), D("1.50"), D("-0.50")),
    ]


def test_unreported_facts(spark):
    services = spark.createDataFrame([("GAME", 1), ("GAME", 0), ("OFF", 0), ("FISH_BUY", 0), ("FISH_HUNTER", 1)], schemas.VAS_SERVICES)
    channels = spark.createDataFrame([("SMS", 1), ("KIOSK", None)], schemas.VAS_CHANNELS)
    facts = spark.createDataFrame(
        [
            ("GAME", at("2024-03-01"), 1),
            ("FISH_BUY", at("2024-03-01"), 1),
            ("OFF", at("2024-03-31 23:59"), 2),
            ("OFF", at("2024-03-02"), None),
            ("OFF", at("2024-04-01"), 50),
            ("game", at("2024-03-02"), 4),
        ],
        schemas.SERVICE_DAILY_FACTS,
    )
    by_channel = spark.createDataFrame(
        [("SMS", at("2024-03-01"), 1), ("KIOSK", at("2024-03-01"), 2), (None, at("2024-03-01"), 3), (None, at("2024-03-05"), 4)],
        schemas.CHANNEL_REPORT_BY_DAY,
    )
    got = controls.unreported_facts({"base": facts}, by_channel, services, channels).collect()
    assert {tuple(r) for r in got} == {
        ("base", "OFF", 2, 2, "inactive"),
        ("base", "game", 1, 4, "unknown"),
        ("channel", "KIOSK", 1, 2, "inactive"),
        ("channel", None, 2, 7, "unknown"),
    }
    assert len(got) == 4


def test_listing_ranks_numbers_of_any_length(spark):
    labels = ["9" * 40, "45", "1", "Lũy kế tới ngày", "7 ", "", "01", "Lũy kế Tháng", "100", "lũy kế tháng", "7\n"]
    export = spark.createDataFrame([("S", x, 1) for x in labels], "service_name string, specific_day string, v int")
    listed = service_revenue_listing(export)
    assert listed.columns == ["service_name", "specific_day", "position", "v"]
    assert [r.specific_day for r in listed.orderBy("position").collect()] == [
        "01", "1", "Lũy kế Tháng", "Lũy kế tới ngày", "45", "100", "9" * 40, "", "7\n", "7 ", "lũy kế tháng",
    ]


def test_csv_records():
    read = employee_files.csv_records
    assert read('h\r\n1,"a, ""b""\nc",,"",x\r\n') == [["h"], ["1", 'a, "b"\nc', None, "", "x"]]
    assert read("h\n\n1,") == [["h"], [None], ["1", None]]
    assert read('h\n1,"open') is None
    assert read('h\n1,"a""') is None
    assert read("") == read(None) == []
    assert read('a"b,c"d\re') == [["ab,cd\re"]]


def test_staging_rejects_only_broken_files(spark, scratch):
    head = "Serial,Company,Markme,Description,Leave\n"
    files = spark.createDataFrame(
        [
            (1, head + '007,"A, B",m,"",1\n7,"A, B",m,"",01\n8,C,m,,\n'),
            (2, head + "1,short\n"),
            (3, head + '1,A,m,"d,1\n'),
            (4, head + "1,A,m,d,1\n01,A,m,other,1\n"),
            (5, head + "1,A,m,d,3000000000\n"),
            (6, head),
            (7, ""),
            (8, head + "5,E,m,d,2"),
        ],
        schemas.EMPLOYEE_FILES,
    )
    for _ in range(2):
        staged = employee_files.stage_files(spark, files, f"{scratch}/staging")
        assert sorted(map(tuple, staged.collect()), key=lambda r: r[:2]) == [
            (1, D(7), "A, B", "m", "", 1), (1, D(8), "C", "m", None, None), (8, D(5), "E", "m", "d", 2),
        ]
    rejected = spark.read.parquet(f"{scratch}/staging/rejected").collect()
    assert sorted(map(tuple, rejected)) == [(2, "field_count"), (3, "open_quote"), (4, "conflicting_key"), (5, "bad_leave")]
