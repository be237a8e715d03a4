"""Spark results against plain Python on random inputs built by the test.

Each test builds one random table (fixed seed), runs the Spark code once, and
compares every row with a slow, obvious Python version.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from daytally import schemas
from daytally.plans import rollups


def py_percent(cur: int, prev: int, zero_base: int = 100) -> Decimal:
    if cur == 0 and prev == 0:
        return Decimal(0)
    if prev == 0:
        return Decimal(zero_base)
    return (Decimal(cur - prev) * 100 / Decimal(prev)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def py_subscriber_base(events, first, last):
    """Replay each (service, subscriber) history event by event."""
    seen = {}
    for e in sorted(events, key=lambda e: e[7]):
        if e[1] is not None and e[0] not in seen:
            seen[e[0]] = e
    changes = sorted((e for e in seen.values() if e[5].lower() in ("register", "cancel")), key=lambda e: (e[1], e[0]))
    services = {e[3] for e in changes}
    out = {}
    day = first
    while day <= last:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        state = {}
        for e in changes:
            if e[1] < end:
                state[(e[3], e[2])] = e[5].lower() == "register"
        for s in services:
            out[(s, day)] = sum(1 for (svc, _), on in state.items() if svc == s and on)
        day += dt.timedelta(days=1)
    return out


def test_subscriber_base_matches_replay(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 2, 25)
    events = []
    for i in range(1500):
        # One hot subscriber holds a third of the events.
        sub = 1 if rng.random() < 0.33 else rng.randint(2, 40)
        ts = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 12))
        action = rng.choice(["register", "cancel", "renew", "REGISTER", "Cancel"])
        service = rng.choice(["A", "B", "C"])
        arrived = ts + dt.timedelta(minutes=rng.randint(0, 4000))
        events.append((i, ts, sub, service, None, action, None, arrived))
        if rng.random() < 0.05:
            events.append((i, ts, sub, service, None, action, None, arrived + dt.timedelta(days=1)))
    events.append((99999, None, 5, "A", None, "register", None, base))
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 6)
    df = spark.createDataFrame(events, schemas.SUBSCRIPTION_EVENTS)
    got = {
        (r.service_name, r.created_at.date()): r.quantity
        for r in rollups.subscriber_base(rollups.events_until(df, last), first, last).collect()
    }
    assert got == py_subscriber_base(events, first, last)
