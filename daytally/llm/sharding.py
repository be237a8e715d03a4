"""Sharding into files of near equal size by sampled splitters.

Documents are ordered by a key made of the text's hash and the id's hash, so
equal texts lie together and yet a large group of them can be cut. Splitters
from a size-weighted sample of the keys cut the key space into ranges of about
equal size. The exact sizes of the ranges then say where each shard begins; a
range that would overfill its shard is subdivided there.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SHARDS = 24
# Sampled keys for each range; the ranges then differ in size by about a seventh.
SAMPLES_PER_RANGE = 50
# Ranges hold about this many bytes at most, so that one fits a task at any size of the input.
RANGE_BYTES = 128 << 20
# Bytes that a record takes beside its text.
RECORD_BYTES = 8


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def order_key(doc_id: Column, text: Column) -> Column:
    """Upper half from the text, lower half from the id."""
    upper = F.xxhash64(text).bitwiseAND(F.lit(-(1 << 32)))
    return upper.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 32) - 1)))


def sampled_splitters(keyed: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantile boundaries of a sample in which a key's chance is in proportion to its size.

    Rows whose -ln(u) / size stays below a limit form such a sample, with u a
    hash of the row. Over ``total`` bytes the limit leaves about
    ``ranges * SAMPLES_PER_RANGE`` rows, however many tasks there are. Only they
    reach the driver.
    """
    u = (F.pmod(F.xxhash64("__key", F.lit(7)), F.lit(1 << 40)) + 1) / float(1 << 40)
    sample = keyed.where(-F.log(u) / F.col("size") <= ranges * SAMPLES_PER_RANGE / max(total, 1)).select("__key")
    keys = sorted(row[0] for row in sample.collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def shard(spark: SparkSession, docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every document.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are kept, and
    earlier ones of the added names are replaced. Shards count from 0 and
    differ in size by less than two documents. ``slot`` numbers the documents
    of a shard from 0 without gaps. NULL texts have the size of an empty record,
    repeated rows are separate documents, and an empty table gives no rows.
    """
    docs = docs.drop("size", "shard", "slot")
    docs = docs.withColumns({"size": record_size(F.col("text")), "__key": order_key(F.col("doc_id"), F.col("text"))})
    held = docs.agg(F.sum("size")).first()[0] or 0
    ranges = max(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // RANGE_BYTES))
    splitters = np.array(sampled_splitters(docs, ranges, held), dtype=np.int64)

    @F.arrow_udf("int")
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, key.to_numpy(), side="right"), pa.int32())

    ranged = docs.withColumn("__range", range_of("__key"))
    in_range = Window.partitionBy("__range").orderBy("__key", "doc_id")
    totals = ranged.groupBy("__range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    sizes = {row["__range"]: (row["bytes"], row["n"]) for row in totals.collect()}
    order = range(len(splitters) + 1)
    bytes_before = [0, *accumulate(sizes.get(i, (0, 0))[0] for i in order)]
    rows_before = [0, *accumulate(sizes.get(i, (0, 0))[1] for i in order)]
    total = max(bytes_before[-1], 1)

    def placed(rows: DataFrame) -> DataFrame:
        """Each row's shard from the bytes that lie before its middle, and its place among all rows."""
        earlier = lambda held: F.get(F.lit(held).cast("array<long>"), F.col("__range"))
        middle = earlier(bytes_before) + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
        at = F.floor(middle * n_shards / float(total)).cast("int")
        rank = earlier(rows_before) + F.row_number().over(in_range) - 1
        return rows.withColumns({"shard": F.least(at, F.lit(n_shards - 1)), "__rank": rank})

    # Shards follow one another in the order, so their row counts give the place where each begins.
    narrow = placed(ranged.select("doc_id", "size", "__key", "__range"))
    counts = {row["shard"]: row["count"] for row in narrow.groupBy("shard").count().collect()}
    first = [0, *accumulate(counts.get(i, 0) for i in range(n_shards))]
    slot = F.col("__rank") - F.get(F.lit(first).cast("array<long>"), F.col("shard"))
    return placed(ranged).withColumn("slot", slot.cast("long")).drop("__rank", "__range", "__key")
