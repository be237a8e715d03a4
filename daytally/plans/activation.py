"""Customer activation: open an account for each pending customer, then activate.

Both outputs derive from one snapshot of the customer table, so the set of
customers activated and the set given accounts cannot drift apart. An account
is opened only for a pending customer with no account at all (an anti join),
which makes a rerun, or a replay after a failure between the two writes, add
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Status values of the customer table.
PENDING = "0"
ACTIVE = "1"


def pending_customers(customers: DataFrame) -> DataFrame:
    """``id`` of customers whose status is exactly '0' (not NULL, not '0 ')."""
    return customers.where(F.col("status") == F.lit(PENDING)).select("id")


def open_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """``customer_id`` of pending customers that have no account yet.

    Accounts are reduced to distinct customer ids before the anti join, so a
    customer holding very many accounts collapses map-side instead of
    landing in one task.
    """
    pending = pending_customers(customers)
    holders = accounts.select("customer_id").distinct()
    return pending.join(holders, pending["id"] == holders["customer_id"], "left_anti").select(
        F.col("id").alias("customer_id")
    )


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """``customer_id, n_accounts`` for customers holding two or more accounts."""
    return (
        accounts.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_accounts"))
        .where(F.col("n_accounts") > 1)
    )


def new_accounts(customers: DataFrame, accounts: DataFrame, opened_at: dt.datetime) -> DataFrame:
    """``account_id, customer_id, opened_at`` rows to append for this run.

    A new ``account_id`` is the largest existing id plus one plus the
    customer's offset from the smallest id being opened: unique, larger than
    any existing id, and the same on a recomputation, without a global sort.
    Only two scalars (the largest account id and the smallest customer id)
    come back to the driver.
    """
    return numbered_accounts(open_accounts(customers, accounts), accounts.agg(F.max("account_id")).first()[0], opened_at)


def numbered_accounts(to_open: DataFrame, top: int | None, opened_at: dt.datetime) -> DataFrame:
    """Account rows for the customers of ``to_open``, with ids above ``top``."""
    low = to_open.agg(F.min("customer_id")).first()[0]
    if low is None:
        return to_open.select(
            F.lit(None).cast("bigint").alias("account_id"), "customer_id", F.lit(None).cast("timestamp_ntz").alias("opened_at")
        ).where(F.lit(False))
    base = (top or 0) + 1
    return to_open.select(
        (F.lit(base) + F.col("customer_id") - F.lit(low)).cast("bigint").alias("account_id"),
        "customer_id",
        F.lit(opened_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("opened_at"),
    )


def activated(customers: DataFrame) -> DataFrame:
    """The customer table with every pending status set to '1'; nothing else changes."""
    status = F.when(F.col("status") == F.lit(PENDING), F.lit(ACTIVE)).otherwise(F.col("status"))
    return customers.select(*[status.alias("status") if c == "status" else F.col(c) for c in customers.columns])


def activate_customers(
    customers: DataFrame, accounts: DataFrame, opened_at: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """``(customers, accounts)`` after one activation run, from one snapshot."""
    added = new_accounts(customers, accounts, opened_at)
    return activated(customers), accounts.unionByName(added)


def run_activation(
    spark: SparkSession,
    customers: DataFrame,
    accounts: DataFrame,
    out_root: str,
    opened_at: dt.datetime,
) -> DataFrame:
    """Write the new accounts snapshot, then the customers snapshot.

    Outputs go to ``out_root/accounts`` and ``out_root/customers``, never over
    the inputs. Accounts are written first: if the job stops before the
    customers are written, a rerun finds those accounts and opens no second
    one. Returns the customers snapshot as written.
    """
    new_customers, new_accounts_table = activate_customers(customers, accounts, opened_at)
    new_accounts_table.write.mode("overwrite").parquet(f"{out_root}/accounts")
    new_customers.write.mode("overwrite").parquet(f"{out_root}/customers")
    return spark.read.parquet(f"{out_root}/customers")


def account_outcomes(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every account with its ``outcome`` when accounts are repaired.

    ``'no_customer'`` if the customer doesn't exist, ``'kept'`` for a customer's
    earliest account (the lowest id on ties), and ``'surplus'`` for the others.
    """
    first = accounts.groupBy("customer_id").agg(F.min(F.struct("opened_at", "account_id"))["account_id"].alias("first_account"))
    known = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("known")).distinct()
    owners = first.join(known, "customer_id", "left")
    outcome = (
        F.when(F.col("known").isNull(), F.lit("no_customer"))
        .when(F.col("account_id") == F.col("first_account"), F.lit("kept"))
        .otherwise(F.lit("surplus"))
    )
    return accounts.join(owners, "customer_id", "left").select("account_id", "customer_id", "opened_at", outcome.alias("outcome"))


def repair_accounts(spark: SparkSession, accounts: DataFrame, customers: DataFrame, out_root: str) -> DataFrame:
    """Write the repaired accounts to ``out_root/accounts`` and the rest, with the reason, to ``out_root/set_aside``.

    Returns all accounts with their outcome. A second run on the repaired table
    keeps every row.
    """
    account_outcomes(accounts, customers).write.parquet(f"{out_root}/outcomes")
    judged = spark.read.parquet(f"{out_root}/outcomes")
    judged.where("outcome = 'kept'").drop("outcome").write.parquet(f"{out_root}/accounts")
    judged.where("outcome != 'kept'").withColumnRenamed("outcome", "reason").write.parquet(f"{out_root}/set_aside")
    return judged
