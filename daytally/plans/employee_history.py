"""The employee table with its history: who was where after any past file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.plans.employee_files import stage_files
from daytally.plans.employees import KEY, UPDATED

HISTORY = (KEY, "company_name", *UPDATED, "valid_from", "valid_to")


def opening_history(employees: DataFrame) -> DataFrame:
    """A stored employee table as the first versions of its history."""
    never = F.lit(None).cast("bigint")
    return employees.select(*HISTORY[:-2], never.alias("valid_from"), never.alias("valid_to"))


def with_files(history: DataFrame, lines: DataFrame) -> DataFrame:
    """A history after the accepted files of ``lines``, one row per version of an employee.

    A version is valid from the file that began it (NULL: from the start) until
    the file that began the next. ``lines`` has one row per ``file_id`` and key. A
    file that changes nothing begins no version, so files may be applied again,
    and a file that comes late takes its place among the others. Employees keep
    the company name of their first version.
    """
    known = history.select(*HISTORY[:-1], F.lit(0).alias("source"))
    told = lines.select(*HISTORY[:-2], F.col("file_id").alias("valid_from"), F.lit(1).alias("source"))
    in_order = Window.partitionBy(KEY).orderBy(F.col("valid_from").asc_nulls_first(), "source")
    state = F.struct(*UPDATED)
    versions = (
        known.unionByName(told)
        .withColumn("same", state.eqNullSafe(F.lag(state).over(in_order)))
        .withColumn("company_name", F.first("company_name").over(in_order))
        .where("NOT same")
    )
    following = Window.partitionBy(KEY).orderBy(F.col("valid_from").asc_nulls_first())
    return versions.withColumn("valid_to", F.lead("valid_from").over(following)).select(*HISTORY)


def as_of(history: DataFrame, file_id: int) -> DataFrame:
    """The employee table as it stood after file ``file_id``."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= file_id)
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > file_id))).select(*HISTORY[:-2])


def load_history(spark: SparkSession, history: DataFrame, files: DataFrame, out_root: str) -> DataFrame:
    """Apply raw employee files and write the history to ``out_root/history``, a new snapshot.

    Broken files change nothing and are listed with their reason under ``out_root/rejected``.
    """
    with_files(history, stage_files(spark, files, out_root)).write.parquet(f"{out_root}/history")
    return spark.read.parquet(f"{out_root}/history")
