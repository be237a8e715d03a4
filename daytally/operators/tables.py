"""Keyed-table maintenance on immutable snapshots.

Parquet tables have no UPDATE or MERGE, so every change reads a snapshot and
produces a new one. Matching rows is a shuffle join on the key; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert new keys; on a match overwrite only ``update_cols``.

    A matched row takes ``update_cols`` from the source even when the source
    value is NULL; its other columns keep the target value. Rows only in the
    target stay. ``source`` must hold one row per key (see ``key_violations``).
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    on = [F.col(f"_t_{k}") == F.col(f"_s_{k}") for k in keys]
    joined = t.join(s, on, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"_t_{c}"), F.col(f"_s_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    return joined.select(*out)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Primary-key check: groups of repeated keys and rows with a NULL key.

    Returns ``keys``, ``n`` (rows with that key) and ``reason``
    (``'null_key'`` or ``'repeated_key'``). Partial aggregation runs before the
    shuffle, so a hot key costs one row per map task.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(any_null | (F.col("n") > 1)).withColumn(
        "reason", F.when(any_null, F.lit("null_key")).otherwise(F.lit("repeated_key"))
    )


def update_where_in(
    table: DataFrame,
    key_set: DataFrame,
    key: str,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """``UPDATE table SET ... WHERE key IN (key_set)`` as a new snapshot.

    Repeated keys in ``key_set`` do not multiply rows: the set is reduced to
    distinct keys before a left join that only adds a marker column.
    """
    marks = key_set.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = table.join(marks, table[key] == marks["_k"], "left")
    hit = F.col("_hit").isNotNull()
    out = [
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in table.columns
    ]
    return joined.select(*out)


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_no") -> DataFrame:
    """Number rows from 1 in the given order.

    The window has no partition, so Spark moves every row to one task: use it
    only on aggregated report output of bounded size, never on facts.
    """
    w = Window.orderBy(*order_by)
    return df.select(F.row_number().over(w).alias(name), *df.columns)
