"""CSV in the PostgreSQL ``COPY ... CSV HEADER`` convention.

Fields are ``,``-separated and ``"``-quoted, a doubled quote escapes a quote,
and the header line is skipped. An unquoted empty field is NULL while a quoted
empty field ``""`` is an empty string. Columns bind by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.schemas import EMPLOYEE_CSV_TEXT

# Spark's reader maps both an unquoted empty field and a quoted "" to the same
# value, so a quoted empty field is read as this marker and turned back into ''
# after the read; an unquoted empty field is NULL.
_QUOTED_EMPTY = "\u0000"

# Reader options for the PostgreSQL CSV convention. Spaces around a field are
# data, so they are never trimmed.
_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _QUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_options(multi_line: bool = True, mode: str = "FAILFAST") -> dict[str, str]:
    """Reader options; ``multi_line`` allows line breaks inside quoted fields.

    A multi-line CSV file cannot be split, so each file is read by one task;
    many files still read in parallel.
    """
    return {**_OPTIONS, "multiLine": str(multi_line).lower(), "mode": mode}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    multi_line: bool = True,
) -> DataFrame:
    """Read typed CSV; a line that does not fit the schema fails the read."""
    df = spark.read.options(**csv_options(multi_line)).schema(schema).csv(path)
    out = [
        F.when(F.col(f.name) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV that ``read_csv`` reads back with the same values.

    Quotes every non-NULL string so that empty strings, commas, quotes and line
    breaks survive; a NULL is written as an unquoted empty field.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def batch_of_name(name: Column) -> Column:
    """A file's batch id: all digits of its name, or a checksum of a name without any or with too many."""
    return F.coalesce(F.regexp_replace(name, "[^0-9]", "").try_cast("bigint"), F.crc32(name.cast("binary")))


def read_feed_files(
    spark: SparkSession,
    path: str | list[str],
    batch_of_file: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read employee CSV files as text fields, one feed row per data line.

    ``batch_id`` is that of ``batch_of_name`` unless ``batch_of_file`` maps a
    file name column to other ids. Line numbers are not kept by Spark's CSV
    reader, so ``line_no`` is NULL here.
    """
    raw = read_csv(spark, path, EMPLOYEE_CSV_TEXT).withColumn("_file", F.col("_metadata.file_name"))
    batch = (batch_of_file or batch_of_name)(F.col("_file"))
    return raw.select(
        batch.alias("batch_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        *EMPLOYEE_CSV_TEXT.fieldNames(),
    )
