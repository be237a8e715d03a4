"""Whole employee CSV files, held as texts, read into the typed staging table of the employee load.

A file is one value, so quoted line breaks are no problem and a broken file
harms no other. Its records are taken apart by a small function; types, keys
and conflicts are then checked by the rules of the employee feed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.plans.employees import accepted_lines, apply_files, batch_validation
from daytally.sources.csv import batch_of_name
from daytally.schemas import EMPLOYEE_CSV_TEXT

FIELDS = EMPLOYEE_CSV_TEXT.fieldNames()
# Quoted text, a comma, a line end, or plain text.
PART = re.compile(r'"((?:[^"]|"")*+)"|(,)|(\r?\n)|([^",\r\n]+|\r)')


def csv_records(content: str | None) -> list[list[str | None]] | None:
    """The records of a CSV text, header included, or None if a quote never closes.

    An empty field is None without quotes and an empty string with them. A line
    end after the last record is optional.
    """
    records, record, field, at = [], [], None, 0
    content = content or ""
    while at < len(content):
        part = PART.match(content, at)
        if part is None:
            return None
        at = part.end()
        quoted, comma, line_end, plain = part.groups()
        if comma or line_end:
            record.append(field)
            field = None
            if line_end:
                records.append(record)
                record = []
        else:
            field = (field or "") + (plain if quoted is None else quoted.replace('""', '"'))
    if content and not content.endswith("\n"):
        records.append([*record, field])
    return records


def file_lines(files: DataFrame) -> DataFrame:
    """``batch_id, line_no, broken`` and the five text fields of every record after the header.

    ``broken`` says why a record can't be read: 'open_quote' (one row for the whole file) or 'field_count'.
    """
    records = F.udf(csv_records, "array<array<string>>", useArrow=True)(F.col("content"))
    parsed = files.select(F.col("file_id").alias("batch_id"), records.alias("records"))
    lines = parsed.select("batch_id", F.col("records").isNull().alias("open"), F.posexplode_outer("records").alias("line_no", "record"))
    broken = F.when(F.col("open"), "open_quote").when(F.size("record") != len(FIELDS), "field_count")
    fields = [F.get("record", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)]
    return lines.where(F.col("open") | (F.col("line_no") > 0)).select(
        "batch_id", F.col("line_no").cast("bigint").alias("line_no"), broken.alias("broken"), *fields
    )


def stage_files(spark: SparkSession, files: DataFrame, out_root: str) -> DataFrame:
    """Replace the staging table under ``out_root`` by the accepted files of ``files`` and return it.

    ``files`` has ``file_id`` and ``content``. The result has one row per
    accepted file and key. ``out_root/rejected`` lists every other file with its
    reason. The texts are taken apart once, into ``out_root/lines``.
    """
    file_lines(files).write.mode("overwrite").parquet(f"{out_root}/lines")
    lines = spark.read.parquet(f"{out_root}/lines")
    broken = lines.where("broken IS NOT NULL").groupBy("batch_id").agg(F.max("broken").alias("reason"))
    readable = lines.join(broken, "batch_id", "left_anti").drop("broken")
    batch_validation(readable).write.mode("overwrite").parquet(f"{out_root}/checks")
    checks = spark.read.parquet(f"{out_root}/checks")
    rejected = broken.unionByName(checks.where("NOT accepted").select("batch_id", "reason"))
    rejected.withColumnRenamed("batch_id", "file_id").write.mode("overwrite").parquet(f"{out_root}/rejected")
    staged = accepted_lines(readable, checks).withColumnRenamed("batch_id", "file_id")
    staged.write.mode("overwrite").parquet(f"{out_root}/staging")
    return spark.read.parquet(f"{out_root}/staging")


def read_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_id, content`` of CSV files, one row and one task's work per file.

    ``file_id`` comes from the file's name, so that dated or numbered files keep their order.
    """
    whole = spark.read.text(paths, wholetext=True)
    return whole.select(batch_of_name(F.col("_metadata.file_name")).alias("file_id"), F.col("value").alias("content"))


def load_files(spark: SparkSession, employees: DataFrame, paths: str | list[str], out_root: str) -> DataFrame:
    """Apply CSV files to the employee table in order of their names; return the new snapshot, ``out_root/employees``.

    A broken file, such as one with a short line, rejects itself alone and is listed under ``out_root/rejected``.
    """
    staged = stage_files(spark, read_files(spark, paths), out_root).withColumnRenamed("file_id", "batch_id")
    apply_files(employees, staged).write.mode("overwrite").parquet(f"{out_root}/employees")
    return spark.read.parquet(f"{out_root}/employees")
