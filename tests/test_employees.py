"""Employee feed checks and the ordered upsert, against a file-by-file loop.

The feed rows below are made up for the test. They include a quoted empty
description, NULLs, leading zeros, identical repeated lines, conflicting
lines, a non-numeric key and a non-numeric leave.
"""

from __future__ import annotations

from decimal import Decimal as D

from daytally import schemas
from daytally.plans import employees

TABLE = [
    (D(1), "Acme", "a", "old", 1),
    (D(2), "Beta", "b", "keep", 2),
    (D(5), None, "e", None, None),
]

FEED = [
    # file 1: update key 1 (company kept), insert key 3; a repeated identical line
    (1, 2, "1", "Renamed", "a2", None, "5"),
    (1, 3, "3", 'Gamma, "G"', "c", "", "0"),
    (1, 4, "3", 'Gamma, "G"', "c", "", "0"),
    # file 2: rejected, key 7 held by two different lines
    (2, 2, "7", "X", "x", "d", "1"),
    (2, 3, "0007", "X", "x", "other", "1"),
    # file 3: update key 3 again (keeps the company from file 1), key 1 with leading zeros
    (3, 2, "0003", "Ignored", "c3", "later", None),
    (3, 3, "001", "Ignored", "a3", "x", "07"),
    # file 4: rejected, bad leave
    (4, 2, "9", "N", "n", "d", "ten"),
    # file 5: rejected, non-numeric key and an empty key
    (5, 2, "SN-1", "N", "n", "d", "1"),
    (5, 3, "", "N", "n", "d", "1"),
    # file 6: rejected, missing key
    (6, 2, None, "N", "n", "d", "1"),
    # file 7: insert key 8, NULL leave
    (7, 2, "8", "Eight", "h", "desc", None),
]


def brute_force(table, feed):
    """Apply each file in ascending order, the slow and obvious way."""
    state = {k: [c, m, d, l] for k, c, m, d, l in table}
    for batch in sorted({r[0] for r in feed}):
        lines = [r for r in feed if r[0] == batch]
        typed = []
        ok = True
        for _, _, key, company, markme, desc, leave in lines:
            if key is None or key == "" or not key.isascii() or not key.isdigit():
                ok = False
                break
            if leave is not None and not (leave.isascii() and leave.isdigit()):
                ok = False
                break
            typed.append((D(int(key)), company, markme, desc, None if leave is None else int(leave)))
        if not ok:
            continue
        by_key = {}
        for row in set(typed):
            by_key.setdefault(row[0], []).append(row)
        if any(len(v) > 1 for v in by_key.values()):
            continue
        for key, ((_, company, markme, desc, leave),) in by_key.items():
            if key in state:
                state[key][1:] = [markme, desc, leave]
            else:
                state[key] = [company, markme, desc, leave]
    return sorted((k, *v) for k, v in state.items())


def test_load_equals_file_by_file(spark):
    table = spark.createDataFrame(TABLE, schemas.EMPLOYEES)
    feed = spark.createDataFrame(FEED, schemas.EMPLOYEE_FEED)
    result, rejected = employees.load_feed(table, feed)
    assert sorted(tuple(r) for r in result.collect()) == brute_force(TABLE, FEED)
    assert sorted((r.batch_id, r.reason) for r in rejected.collect()) == [
        (2, "conflicting_key"), (4, "bad_leave"), (5, "missing_key"), (6, "missing_key"),
    ]


def test_batch_validation(spark):
    feed = spark.createDataFrame(FEED, schemas.EMPLOYEE_FEED)
    got = {r.batch_id: (r.n_lines, r.accepted, r.reason) for r in employees.batch_validation(feed).collect()}
    assert got[1] == (3, True, None)
    assert got[2] == (2, False, "conflicting_key")
    assert got[5] == (2, False, "missing_key")


def test_key_violations(spark):
    feed = spark.createDataFrame(FEED, schemas.EMPLOYEE_FEED)
    got = sorted(
        (r.batch_id, "<null>" if r.serial_number is None else r.serial_number, r.reason, r.n)
        for r in employees.key_violations(feed).collect()
    )
    assert got == [
        (2, "7", "conflicting_key", 2),
        (5, "", "missing_key", 1),
        (5, "SN-1", "bad_key", 1),
        (6, "<null>", "missing_key", 1),
    ]


def test_rerun_gives_the_same_table(spark, scratch):
    table = spark.createDataFrame(TABLE, schemas.EMPLOYEES)
    feed = spark.createDataFrame(FEED, schemas.EMPLOYEE_FEED)
    first = employees.run_load(spark, table, feed, f"{scratch}/one")
    second = employees.run_load(spark, table, feed, f"{scratch}/two")
    assert sorted(first.collect()) == sorted(second.collect())


def test_csv_files_load_end_to_end(spark, scratch):
    import os

    # Made-up employee files; the second one has a non-numeric key and is rejected whole.
    folder = f"{scratch}/files"
    os.makedirs(folder)
    header = "Serial Number,Company Name,Employee Markme,Description,Leave\n"
    with open(f"{folder}/employees_0001.csv", "w", encoding="utf-8") as f:
        f.write(header + '1,Renamed,a2,,5\n3,"Gamma, ""G""",c,"",0\n3,"Gamma, ""G""",c,"",0\n')
    with open(f"{folder}/employees_0002.csv", "w", encoding="utf-8") as f:
        f.write(header + "2,Beta,b9,x,1\nSN-1,Bad,z,z,1\n")
    table = spark.createDataFrame(TABLE, schemas.EMPLOYEES)
    out = employees.load_csv_files(spark, table, folder, f"{scratch}/out")
    assert sorted(tuple(r) for r in out.collect()) == [
        (D(1), "Acme", "a2", None, 5),
        (D(2), "Beta", "b", "keep", 2),
        (D(3), 'Gamma, "G"', "c", "", 0),
        (D(5), None, "e", None, None),
    ]
    rejected = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert [(r.batch_id, r.reason) for r in rejected] == [(2, "bad_key")]


def test_typed_csv_fails_on_a_bad_row(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from daytally.sources.csv import read_csv

    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Serial Number,Company Name,Employee Markme,Description,Leave\n1,A,a,d,5\n2,B,b,d,ten\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, path, schemas.EMPLOYEES).collect()
