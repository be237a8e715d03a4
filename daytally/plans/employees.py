"""Employee CSV loads: type and check each file, then upsert accepted files.

A feed row is one CSV line of one file (``batch_id``) with its five fields as
written. Files apply in ascending ``batch_id``; a file with any bad line, or
with two lines that give one key different values, is rejected whole.

Applying accepted files one after another is computed in one pass: for each
key, the last accepted file that holds it decides ``employee_markme``,
``description`` and ``leave``, and, for a key new to the table, the first such
file decides ``company_name`` (later files keep the name of an existing key).
That is one aggregation per key and one full outer join with the table, with
no loop over files and nothing collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.sources.csv import read_feed_files

KEY = "serial_number"
TEXT_FIELDS = ("company_name", "employee_markme", "description")
UPDATED = ("employee_markme", "description", "leave")
DIGITS = r"\A[0-9]+\z"

# Reasons a file is rejected, in the order they are reported.
REASONS = ("missing_key", "bad_key", "bad_leave", "conflicting_key")


def typed_lines(feed: DataFrame) -> DataFrame:
    """Feed rows with their checks and typed values.

    Adds ``missing_key`` (NULL or empty key), ``bad_key`` (not all ASCII
    digits, or too long for the key type), ``bad_leave`` (not NULL and not all
    digits), ``key`` (the number, leading zeros ignored), ``leave_int``, and
    ``leave_cmp`` (the leave as compared between lines: the number when
    valid, else the text as written).
    """
    serial = F.col(KEY)
    key = F.when(serial.rlike(DIGITS), serial.try_cast("decimal(38,0)"))
    leave = F.col("leave")
    leave_int = F.when(leave.rlike(DIGITS), leave.try_cast("int"))
    missing = serial.isNull() | (serial == F.lit(""))
    return feed.select(
        "*",
        missing.alias("missing_key"),
        (~missing & key.isNull()).alias("bad_key"),
        (leave.isNotNull() & leave_int.isNull()).alias("bad_leave"),
        key.alias("key"),
        leave_int.alias("leave_int"),
        F.coalesce(leave_int.cast("string"), leave).alias("leave_cmp"),
    )


def key_groups(feed: DataFrame) -> DataFrame:
    """One row per file and key, from one pass over the feed.

    ``serial_number`` is the key as written for missing or malformed keys
    (``kind`` 'missing_key' or 'bad_key'), else the number without leading
    zeros (``kind`` NULL). ``n`` counts the lines, ``versions`` the distinct
    typed lines (more than one is a conflict), and ``bad_leave`` flags a
    line with a malformed leave. Both checks below read only this aggregate.
    """
    lines = typed_lines(feed)
    kind = (
        F.when(F.col("missing_key"), F.lit("missing_key"))
        .when(F.col("bad_key"), F.lit("bad_key"))
        .otherwise(F.lit(None).cast("string"))
    )
    serial = F.when(F.col("missing_key") | F.col("bad_key"), F.col(KEY)).otherwise(F.col("key").cast("string"))
    return lines.groupBy("batch_id", serial.alias("serial_number"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*TEXT_FIELDS, "leave_cmp")).alias("versions"),
        F.max(F.col("bad_leave").cast("int")).alias("bad_leave"),
    )


def batch_validation(feed: DataFrame) -> DataFrame:
    """``batch_id, n_lines, accepted, reason``: one row per file of the feed."""
    groups = key_groups(feed)
    conflict = F.col("kind").isNull() & (F.col("versions") > 1)
    checks = groups.groupBy("batch_id").agg(
        F.sum("n").alias("n_lines"),
        F.max((F.col("kind") == F.lit("missing_key")).cast("int")).alias("missing_key"),
        F.max((F.col("kind") == F.lit("bad_key")).cast("int")).alias("bad_key"),
        F.max("bad_leave").alias("bad_leave"),
        F.max(conflict.cast("int")).alias("conflicting_key"),
    )
    reason: Column | None = None
    for name in REASONS:
        hit = F.coalesce(F.col(name), F.lit(0)) == 1
        reason = F.when(hit, F.lit(name)) if reason is None else reason.when(hit, F.lit(name))
    reason = reason.otherwise(F.lit(None).cast("string"))
    return checks.select("batch_id", F.col("n_lines").cast("bigint"), reason.isNull().alias("accepted"), reason.alias("reason"))


def key_violations(feed: DataFrame) -> DataFrame:
    """``batch_id, serial_number, reason, n``: each offending key of each file.

    Missing and malformed keys are reported as written; a conflicting key as
    its number without leading zeros. ``n`` counts the file's lines with that
    key, identical repeats included. Lines failing only on ``leave`` are not
    listed.
    """
    groups = key_groups(feed)
    offending = groups.where(F.col("kind").isNotNull() | (F.col("versions") > 1))
    return offending.select(
        "batch_id", "serial_number", F.coalesce(F.col("kind"), F.lit("conflicting_key")).alias("reason"), "n"
    )


def accepted_lines(feed: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Typed lines of accepted files, lines equal after typing counted once."""
    validation = validation if validation is not None else batch_validation(feed)
    ok = validation.where(F.col("accepted")).select("batch_id")
    lines = typed_lines(feed).join(ok, "batch_id", "left_semi")
    return lines.select(
        "batch_id", F.col("key").alias(KEY), *TEXT_FIELDS, F.col("leave_int").alias("leave")
    ).distinct()


def apply_files(employees: DataFrame, lines: DataFrame) -> DataFrame:
    """The employee table after applying accepted lines file by file.

    ``lines`` holds one row per (``batch_id``, key). A key in the table keeps
    its ``company_name`` and takes the updated fields of its last file, NULLs
    included; a new key takes the company name of its first file. Keys only
    in the table stay as they are.
    """
    per_key = lines.groupBy(KEY).agg(
        F.max(F.struct("batch_id", *UPDATED)).alias("last"),
        F.min(F.struct("batch_id", "company_name")).alias("first"),
    )
    t = employees.select(*[F.col(c).alias(f"t_{c}") for c in employees.columns], F.lit(True).alias("in_table"))
    joined = t.join(per_key, t[f"t_{KEY}"] == per_key[KEY], "full_outer")
    in_feed = F.col("last").isNotNull()
    in_table = F.col("in_table").isNotNull()
    out = [F.coalesce(F.col(f"t_{KEY}"), F.col(KEY)).cast("decimal(38,0)").alias(KEY)]
    out.append(F.when(in_table, F.col("t_company_name")).otherwise(F.col("first.company_name")).alias("company_name"))
    for c in UPDATED:
        out.append(F.when(in_feed, F.col(f"last.{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    return joined.select(*out).select(KEY, "company_name", "employee_markme", "description", F.col("leave").cast("int"))


def load_feed(employees: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(table, rejected files)`` after applying the whole feed in file order."""
    validation = batch_validation(feed)
    table = apply_files(employees, accepted_lines(feed, validation))
    return table, validation.where(~F.col("accepted"))


def run_load(spark: SparkSession, employees: DataFrame, feed: DataFrame, out_root: str) -> DataFrame:
    """Write the rejected files, then the new table snapshot; return the snapshot.

    Outputs go to ``out_root/checks`` (every file), ``out_root/rejected`` and
    ``out_root/employees``; the input table is never overwritten, and a rerun
    writes the same rows. The checks are computed once and read back.
    """
    batch_validation(feed).write.mode("overwrite").parquet(f"{out_root}/checks")
    checks = spark.read.parquet(f"{out_root}/checks")
    checks.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out_root}/rejected")
    table = apply_files(employees, accepted_lines(feed, checks))
    table.write.mode("overwrite").parquet(f"{out_root}/employees")
    return spark.read.parquet(f"{out_root}/employees")


def load_csv_files(
    spark: SparkSession, employees: DataFrame, paths: str | list[str], out_root: str
) -> DataFrame:
    """The whole CSV load: read employee files, check each one, upsert the good ones.

    Each file is one batch, numbered by the digits in its name and applied in
    that order. Fields are read as text in the PostgreSQL CSV convention and
    typed by the same checks as the feed table.
    """
    return run_load(spark, employees, read_feed_files(spark, paths), out_root)


def table_key_check(table: DataFrame) -> DataFrame:
    """``serial_number, n, reason``: keys of a stored table that are missing or held by several rows.

    All rows without a key make one row with reason ``missing_key``; copies of a
    row count towards ``repeated_key``.
    """
    missing = F.col(KEY).isNull()
    return table.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where(missing | (F.col("n") > 1)).select(
        KEY, "n", F.when(missing, "missing_key").otherwise("repeated_key").alias("reason")
    )
