"""Employee CSV files applied as they arrive, each exactly once.

Each micro-batch holds whole files (a file source never splits a file). The
batch checks its files, applies the accepted ones in ``batch_id`` order to the
latest snapshot, and writes a new snapshot to ``snapshots/epoch=N`` together
with its rejected files and a one-row entry in the snapshot log. The previous
snapshot is found in that log, so a retried batch starts again from the same
snapshot and writes the same result: no file is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.plans.employees import load_feed
from daytally.schemas import EMPLOYEE_FEED, EMPLOYEES

LOG_SCHEMA = "snapshot_epoch long, path string"


class FeedSink:
    """``foreachBatch`` handler that upserts each batch of files."""

    def __init__(self, employees_path: str, out_root: str) -> None:
        self.employees_path = employees_path
        self.root = out_root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/snapshot_log"

    def prepare(self, spark: SparkSession) -> None:
        spark.createDataFrame([(-1, self.employees_path)], LOG_SCHEMA).write.mode("ignore").parquet(
            f"{self.log_path}/epoch=-1"
        )

    def latest_before(self, spark: SparkSession, epoch_id: int) -> str:
        """Path of the newest snapshot written by an earlier batch."""
        log = spark.read.parquet(self.log_path).where(F.col("epoch") < F.lit(epoch_id))
        return log.orderBy(F.col("snapshot_epoch").desc()).select("path").first()[0]

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.persist()
        try:
            previous = spark.read.schema(EMPLOYEES).parquet(self.latest_before(spark, epoch_id))
            table, rejected = load_feed(previous, files)
            path = f"{self.root}/snapshots/epoch={epoch_id}"
            rejected.write.mode("overwrite").parquet(f"{self.root}/rejected/epoch={epoch_id}")
            table.write.mode("overwrite").parquet(path)
            spark.createDataFrame([(epoch_id, path)], LOG_SCHEMA).write.mode("overwrite").parquet(
                f"{self.log_path}/epoch={epoch_id}"
            )
        finally:
            files.unpersist()


def start_feed(
    spark: SparkSession,
    source: str,
    employees_path: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "5 minutes",
) -> StreamingQuery:
    """Start applying employee feed files (Parquet, feed layout) under ``source``."""
    sink = FeedSink(employees_path, out_root)
    sink.prepare(spark)
    reader = spark.readStream.schema(EMPLOYEE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest employee snapshot the stream has written."""
    sink = FeedSink("", out_root)
    return spark.read.schema(EMPLOYEES).parquet(sink.latest_before(spark, 1 << 62))


def rejected_files(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/rejected")
