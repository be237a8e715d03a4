"""Table operators on small hand-made tables."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from daytally.operators.tables import key_violations, update_where_in, upsert
from daytally.plans.service_revenue import service_revenue_listing
from daytally.sources.sinks import ensure_table

EMP = "serial_number decimal(38,0), company_name string, employee_markme string, description string, leave int"


def test_upsert_overwrites_listed_columns_even_with_null(spark):
    target = spark.createDataFrame([(D(1), "Acme", "a", "old", 1), (D(2), "Beta", "b", "keep", 2)], EMP)
    source = spark.createDataFrame([(D(1), "Renamed", "a2", None, 5), (D(3), 'Gamma, "G"', "c", "", 0)], EMP)
    out = upsert(target, source, ["serial_number"], ["employee_markme", "description", "leave"])
    assert sorted(tuple(r) for r in out.collect()) == [
        (D(1), "Acme", "a2", None, 5),
        (D(2), "Beta", "b", "keep", 2),
        (D(3), 'Gamma, "G"', "c", "", 0),
    ]


def test_key_violations_reports_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], "k int, v string")
    got = sorted((r.k, r.n, r.reason) for r in key_violations(df, ["k"]).collect() if r.k is not None)
    assert got == [(1, 2, "repeated_key")]
    assert [r.reason for r in key_violations(df, ["k"]).where(F.col("k").isNull()).collect()] == ["null_key"]


def test_update_where_in_keeps_row_count(spark):
    table = spark.createDataFrame([(1, "0"), (2, "1"), (3, None), (4, "0"), (5, "2")], "id long, status string")
    keys = spark.createDataFrame([(1,), (4,), (4,), (9,)], "id long")
    out = update_where_in(table, keys, "id", {"status": F.lit("1")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "1"), (2, "1"), (3, None), (4, "1"), (5, "2")]


def test_listing_order(spark):
    labels = ["10", "2", "Lũy kế tới ngày", "n/a", "01", "Lũy kế Tháng"]
    export = spark.createDataFrame([("S", x, i) for i, x in enumerate(labels)] + [("T", "1", 9)], "service_name string, specific_day string, v int")
    got = sorted((r.service_name, r.position, r.specific_day) for r in service_revenue_listing(export).collect())
    assert [x[2] for x in got if x[0] == "S"] == ["01", "2", "10", "Lũy kế Tháng", "Lũy kế tới ngày", "n/a"]
    assert ("T", 1, "1") in got


def test_ensure_table_is_idempotent(spark, scratch):
    ensure_table(spark, "employees_check", "serial_number DECIMAL(38,0), company_name STRING", f"{scratch}/t")
    ensure_table(spark, "employees_check", "serial_number DECIMAL(38,0), company_name STRING", f"{scratch}/t")
    assert spark.table("employees_check").columns == ["serial_number", "company_name"]
    spark.sql("DROP TABLE employees_check")
