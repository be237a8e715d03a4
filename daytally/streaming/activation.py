"""Customer activation as customers stream in.

Each micro-batch of customer rows is activated against the accounts known so
far: the initial accounts plus those opened by earlier batches. A batch
writes the accounts it opens before the customers it activates, both into
folders keyed by its epoch, so a retried or replayed batch overwrites its own
output and never opens a second account.

The holders of accounts are kept in order of customer id, so a batch reads only
those parts of the files that may hold its own pending customers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.plans.activation import activated, numbered_accounts, open_accounts, pending_customers
from daytally.schemas import ACCOUNTS, CRM_CUSTOMERS


class ActivationSink:
    """``foreachBatch`` handler for the activation stream."""

    def __init__(self, accounts_path: str, out_root: str, opened_at: dt.datetime) -> None:
        self.accounts_path = accounts_path
        self.root = out_root.rstrip("/")
        self.opened_at = opened_at
        self._holders: tuple[str, int | None] | None = None

    @property
    def opened_path(self) -> str:
        return f"{self.root}/accounts_opened"

    @property
    def customers_path(self) -> str:
        return f"{self.root}/customers"

    def prepare(self, spark: SparkSession) -> None:
        spark.createDataFrame([], ACCOUNTS).write.mode("ignore").parquet(f"{self.opened_path}/epoch=-1")
        spark.createDataFrame([], CRM_CUSTOMERS).write.mode("ignore").parquet(f"{self.customers_path}/epoch=-1")

    def holders(self, spark: SparkSession) -> tuple[str, int | None]:
        """Customers with an initial account, ordered by id, and the largest account id; made once per start."""
        if self._holders is None:
            path = f"{self.root}/holders/{uuid.uuid4().hex}"
            accounts = spark.read.schema(ACCOUNTS).parquet(self.accounts_path)
            holders = accounts.groupBy("customer_id").agg(F.max("account_id").alias("account_id"))
            holders.repartitionByRange("customer_id").sortWithinPartitions("customer_id").write.parquet(path)
            self._holders = path, spark.read.parquet(path).agg(F.max("account_id")).first()[0]
        return self._holders

    def to_add(self, spark: SparkSession, customers: DataFrame, below: int) -> DataFrame:
        """The accounts to open for a batch, given those opened by the batches before it."""
        path, top = self.holders(spark)
        opened = spark.read.parquet(self.opened_path).where(F.col("epoch") < F.lit(below))
        low, high = pending_customers(customers).agg(F.min("id"), F.max("id")).first()
        own = F.col("customer_id").between(F.lit(low), F.lit(high))
        known = spark.read.parquet(path).where(own).select("customer_id").unionByName(opened.where(own).select("customer_id"))
        latest = opened.agg(F.max("account_id")).first()[0]
        return numbered_accounts(open_accounts(customers, known), max(top or 0, latest or 0), self.opened_at)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        customers = batch.persist()
        try:
            added = self.to_add(spark, customers, epoch_id)
            added.write.mode("overwrite").parquet(f"{self.opened_path}/epoch={epoch_id}")
            activated(customers).write.mode("overwrite").parquet(f"{self.customers_path}/epoch={epoch_id}")
        finally:
            customers.unpersist()


def start_activation(
    spark: SparkSession,
    source: str,
    accounts_path: str,
    out_root: str,
    checkpoint: str,
    opened_at: dt.datetime,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "5 minutes",
) -> StreamingQuery:
    """Start activating customers from the Parquet files under ``source``."""
    sink = ActivationSink(accounts_path, out_root, opened_at)
    sink.prepare(spark)
    reader = spark.readStream.schema(CRM_CUSTOMERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def activated_customers(spark: SparkSession, out_root: str) -> DataFrame:
    """Every customer the stream has seen, with its status after activation."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/customers").select(*CRM_CUSTOMERS.fieldNames())


def all_accounts(spark: SparkSession, accounts_path: str, out_root: str) -> DataFrame:
    """The initial accounts and every account the stream opened."""
    opened = spark.read.parquet(f"{out_root.rstrip('/')}/accounts_opened").select(*ACCOUNTS.fieldNames())
    return spark.read.schema(ACCOUNTS).parquet(accounts_path).unionByName(opened)
