"""Where reports and snapshots are written.

Outputs go to paths given by the caller. A path is never overwritten while it
is being read: snapshots are written to new locations, and refreshing one day
of a rollup replaces only that day's partition folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daytally.sources.csv import write_csv


def report_path(root: str, report: str, report_date: dt.date) -> str:
    """``<root>/<report>/report_date=<yyyy-MM-dd>``: one output per report and date."""
    return f"{root.rstrip('/')}/{report}/report_date={report_date.isoformat()}"


def write_report(df: DataFrame, root: str, report: str, report_date: dt.date, fmt: str = "parquet") -> str:
    """Write a report for a date, replacing an earlier run for that date.

    Reports are small aggregated grids, so they are gathered into one file
    after they are computed in parallel.
    """
    path = report_path(root, report, report_date)
    df.repartition(1).write.mode("overwrite").format(fmt).option("header", "true").save(path)
    return path


def read_report(spark: SparkSession, root: str, report: str, report_date: dt.date, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(report_path(root, report, report_date))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; leave the others.

    Dynamic partition overwrite keeps every partition that ``df`` has no rows
    for, so a caller that must empty a partition writes that folder itself.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole table at ``path``; ``df`` must not read ``path``."""
    df.write.mode("overwrite").parquet(path)


def ensure_table(spark: SparkSession, name: str, ddl: str, location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS name (ddl) USING parquet``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{where}")


def export_table(df: DataFrame, path: str) -> str:
    """Write a whole table as CSV with a header; fail if the table is empty.

    The emptiness check reads at most one row, so the table is scanned once
    more only up to its first non-empty split.
    """
    if df.isEmpty():
        raise ValueError("refusing to export an empty table")
    write_csv(df, path)
    return path
