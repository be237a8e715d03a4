"""Payers by period and catalogue matches against exact counts and plain searches."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import pytest
from helpers import duckdb_rows

from daytally import runs
from daytally.operators.events import EVENT_COLUMNS
from daytally.plans import name_matches, payers, periods
from daytally.schemas import SUBSCRIPTION_EVENTS

EXACT_PAYERS = """
WITH paid AS (
    SELECT CAST(ts AS DATE) AS day, subscriber_id FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS arrival
        FROM subscription_events WHERE ts IS NOT NULL
    ) WHERE arrival = 1 AND amount IS NOT NULL
)
SELECT period, CAST(date_trunc(period, day) AS DATE), count(DISTINCT subscriber_id)
FROM paid, (VALUES ('day'), ('month'), ('year')) p(period) GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_payers_are_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = {(period, day): n for period, day, n in duckdb_rows(root, EXACT_PAYERS)[1]}
    got = {(r.period, r.first_day): r.payers_estimate for r in runs.distinct_payers_by_period(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())


def event(i: int, ts: str, action: str, subscriber: int = 1, service: str = "A", amount: int | None = None):
    at = dt.datetime.fromisoformat(ts)
    values = (i, at, subscriber, service, None, action, amount and decimal.Decimal(amount), at)
    return dict(zip(EVENT_COLUMNS, values))


def test_payers_of_a_range_and_of_refreshed_days(spark):
    rows = [event(i, f"2024-01-0{1 + i % 3} 10:00:00", "renew", subscriber=i % 5, amount=1) for i in range(15)]
    daily = payers.daily_payers(spark.createDataFrame(rows, SUBSCRIPTION_EVENTS))
    more = spark.createDataFrame([*rows, event(99, "2024-01-02 11:00:00", "renew", 99, amount=1)], SUBSCRIPTION_EVENTS)
    count = lambda days, first, last: payers.payers_between(days, first, last).first()[0]
    assert count(daily, "2024-01-01", "2024-01-03") == 5
    assert count(daily, "2025-01-01", "2025-01-03") == 0
    daily = payers.refreshed(daily, payers.daily_payers(more), "2024-01-02", "2024-01-02")
    assert (count(daily, "2024-01-01", "2024-01-01"), count(daily, "2024-01-02", "2024-01-03")) == (5, 6)


def test_periods_over_days_and_repeats(spark):
    told = [
        ("2024-01-01 08:00:00", "cancel"), ("2024-01-01 09:00:00", "register"), ("2024-01-01 10:00:00", "register"),
        ("2024-01-03 08:00:00", "REGISTER"), ("2024-01-03 09:00:00", "cancel"), ("2024-01-03 10:00:00", "register"),
        ("2024-01-03 11:00:00", "cancel"), ("2024-01-03 12:00:00", "register"), ("2024-01-05 08:00:00", "cancel"),
        ("2024-01-05 09:00:00", "cancel"), ("2024-01-06 09:00:00", "register"),
    ]
    rows = [event(i, ts, action) for i, (ts, action) in enumerate(told)]
    got = periods.subscription_periods(spark.createDataFrame(rows, SUBSCRIPTION_EVENTS)).collect()
    short = lambda at: at and at.strftime("%d %H")
    assert sorted((short(r.started_at), short(r.ended_at)) for r in got) == [("01 09", "03 09"), ("03 10", "03 11"), ("03 12", "05 08"), ("06 09", None)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_a_search_of_all_pairs(spark):
    listed = ["WEB", "SMS", "APP", "Web", "USSD", "GAME_ARENA", "GAME_ARENA", "NEWS_FLASH ", "Nhạc chờ", "", "X", "MUSIC_BOX", "FISH_HUNTER", None]
    written = ["web ", "sms", "GAMEARENA", "GMAE_ARENA", "nhạc  chờ", "NEWSFLSH", " ", "x ", "y", "USSDD", "MUSICBOX2", "ISH_HUNTERS", "zzzzzzzz", "WEB", "web ", None]
    frame = lambda names: spark.createDataFrame([("channel", name) for name in names], "kind string, name string")
    got = {tuple(r) for r in name_matches.catalogue_matches(frame(written), frame(listed)).collect()}
    want = set()
    for name, n in Counter(w for w in written if w is not None and w not in listed).items():
        plain = name.strip(" ").lower()
        near = {c: edits(plain, c.strip(" ").lower()) for c in listed if c is not None}
        least = min(near.values())
        matches = [c for c, d in near.items() if d == least] if 4 * least <= len(plain) else []
        want |= {("channel", name, c, least, n) for c in matches} or {("channel", name, None, None, n)}
    assert got == want


def test_unknown_names_of_the_tables_find_their_entry(spark, sf001):
    found = {(r.kind, r.name): r.match for r in runs.catalogue_name_matches(spark, sf001).collect()}
    assert found["channel", "sms"] == "SMS"
    assert found["channel", "Web "].strip().lower() == "web"
