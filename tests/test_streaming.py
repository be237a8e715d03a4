"""Streams end with the same tables as the batch jobs over the whole input.

Input is written as several arrival-ordered files. Each test also stops and
restarts from the checkpoint, or hands the same micro-batch to the sink twice,
to check that nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from daytally import schemas
from daytally.plans import activation, employees, rollups
from daytally.streaming import activation as activation_stream
from daytally.streaming import employees as feed_stream


def t(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(days=day, hours=hour)


# (event_id, ts, subscriber, service, channel, action, amount, ingested_at); made up for the test.
EVENTS = [
    (1, t(0, 9), 10, "GAME", "SMS", "register", D("5.00"), t(0, 10)),
    (2, t(0, 11), 11, "GAME", "APP", "REGISTER", None, t(0, 12)),
    (3, t(1, 8), 10, "GAME", "SMS", "cancel", None, t(1, 9)),
    (4, t(1, 9), 10, "GAME", None, "renew", D("2.50"), t(1, 9)),
    (5, t(2, 1), 12, "MUSIC", "WEB", "register", D("1.00"), t(2, 2)),
    (6, None, 13, "MUSIC", "WEB", "register", D("9.00"), t(2, 3)),
    # replays of events 1 and 5, re-sent later
    (1, t(0, 9), 10, "GAME", "SMS", "register", D("5.00"), t(3, 0)),
    (5, t(2, 1), 12, "MUSIC", None, "register", None, t(4, 0)),
    # late rows: events of day 0 and day 1 arriving days later
    (7, t(0, 20), 14, "GAME", "SMS", "register", D("3.00"), t(5, 0)),
    (8, t(1, 7), 11, "GAME", "APP", "Cancel", None, t(6, 0)),
    (9, t(2, 5), 10, "GAME", "SMS", "register", D("4.00"), t(6, 1)),
]


def write_chunks(spark, rows, schema, folder, chunks):
    """Write rows as ``len(chunks)`` files; ``chunks`` holds each file's row indices."""
    for i, idx in enumerate(chunks):
        spark.createDataFrame([rows[j] for j in idx], schema).coalesce(1).write.parquet(f"{folder}/chunk-{i:04d}")


def batch_rollups(spark):
    raw = spark.createDataFrame(EVENTS, schemas.SUBSCRIPTION_EVENTS)
    ev = rollups.events_until(raw, dt.date(2024, 3, 10))
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 10)
    return {
        "new_register": rollups.new_registrations(ev, first, last),
        "cancel": rollups.cancellations(ev, first, last),
        "channel": rollups.channel_registrations(ev, first, last),
        "revenue": rollups.daily_revenue(ev, first, last),
        "subscriber_base": rollups.subscriber_base(ev, first, last),
    }


# (id, status, display_name, segment, created_at, note); made up for the test.
CUSTOMERS = [
    (1, "0", "An", "prepaid", t(0), None),
    (2, "1", "Binh", None, t(0), "long note"),
    (3, None, "Chi", "postpaid", t(1), None),
    (4, "0", "Dung", "prepaid", t(1), None),
    (5, "2", "Em", "prepaid", t(2), None),
    (6, "0 ", "Giang", "prepaid", t(2), None),
    (7, "0", "Hoa", "prepaid", t(3), ""),
]
ACCOUNTS = [(100, 2, t(0)), (101, 4, t(0)), (102, 99, t(0)), (103, 2, t(0))]


def test_activation_batch_and_rerun(spark, scratch):
    customers = spark.createDataFrame(CUSTOMERS, schemas.CRM_CUSTOMERS)
    accounts = spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS)
    now = dt.datetime(2024, 12, 31, 8, 0)
    out = activation.run_activation(spark, customers, accounts, f"{scratch}/one", now)
    status = {r.id: r.status for r in out.collect()}
    assert status == {1: "1", 2: "1", 3: None, 4: "1", 5: "2", 6: "0 ", 7: "1"}
    acc = spark.read.parquet(f"{scratch}/one/accounts")
    assert sorted(r.customer_id for r in acc.collect()) == [1, 2, 2, 4, 7, 99]
    assert acc.select("account_id").distinct().count() == acc.count()
    again = activation.run_activation(spark, out, acc, f"{scratch}/two", now)
    assert sorted(again.collect()) == sorted(out.collect())
    assert spark.read.parquet(f"{scratch}/two/accounts").count() == acc.count()


def test_activation_stream_equals_batch(spark, scratch):
    src = f"{scratch}/src"
    write_chunks(spark, CUSTOMERS, schemas.CRM_CUSTOMERS, src, [[0, 1], [2, 3, 4], [5, 6]])
    spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS).write.parquet(f"{scratch}/accounts")
    now = dt.datetime(2024, 12, 31, 8, 0)
    query = activation_stream.start_activation(spark, f"{src}/*", f"{scratch}/accounts", f"{scratch}/out", f"{scratch}/ck", now, 1)
    query.awaitTermination()
    customers = spark.createDataFrame(CUSTOMERS, schemas.CRM_CUSTOMERS)
    assert sorted(activation_stream.activated_customers(spark, f"{scratch}/out").collect()) == sorted(
        activation.activated(customers).collect()
    )
    accounts = activation_stream.all_accounts(spark, f"{scratch}/accounts", f"{scratch}/out")
    assert sorted(r.customer_id for r in accounts.collect()) == [1, 2, 2, 4, 7, 99]
    n_accounts = accounts.count()
    assert accounts.select("account_id").distinct().count() == n_accounts
    sink = activation_stream.ActivationSink(f"{scratch}/accounts", f"{scratch}/out", now)
    sink(spark.createDataFrame(CUSTOMERS[5:], schemas.CRM_CUSTOMERS), 2)
    assert activation_stream.all_accounts(spark, f"{scratch}/accounts", f"{scratch}/out").count() == n_accounts


def test_feed_stream_equals_batch_load(spark, scratch):
    from test_employees import FEED, TABLE

    spark.createDataFrame(TABLE, schemas.EMPLOYEES).write.parquet(f"{scratch}/employees")
    feed = spark.createDataFrame(FEED, schemas.EMPLOYEE_FEED)
    ids = sorted({r[0] for r in FEED})
    for i, batch in enumerate(ids):
        feed.where(F.col("batch_id") == batch).coalesce(1).write.parquet(f"{scratch}/src/chunk-{i:04d}")
        if i == 2:
            feed_stream.start_feed(spark, f"{scratch}/src/*", f"{scratch}/employees", f"{scratch}/out", f"{scratch}/ck", 1).awaitTermination()
    feed_stream.start_feed(spark, f"{scratch}/src/*", f"{scratch}/employees", f"{scratch}/out", f"{scratch}/ck", 1).awaitTermination()
    expected, _ = employees.load_feed(spark.createDataFrame(TABLE, schemas.EMPLOYEES), feed)
    assert sorted(feed_stream.current_table(spark, f"{scratch}/out").collect()) == sorted(expected.collect())
    assert feed_stream.rejected_files(spark, f"{scratch}/out").count() == 4
