"""Typed reads of the input tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reads bind the declared schema, so column pruning and pushed filters reach the
Parquet scan and a changed source fails instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daytally.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    A declared column that the files lack is an error; Spark alone would read it
    as NULL.
    """
    schema = schema or TABLES[name]
    path = table_path(root, name)
    missing = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` range reads.

    Without a partition column a JDBC read is a single task, so large tables
    should always name a numeric or date column with its bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Append (or overwrite) a DataFrame into a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
