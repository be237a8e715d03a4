"""Hash-tree manifest of a dataset: one root digest for all rows, and a proof for each.

Every row is a leaf. Within a group, such as a source, up to three neighbours at
a time are hashed into their parent until one node is left; the nodes of all
groups then form a tree of their own, whose top is the root.

Trees are built in aligned blocks of 729 leaves. A block keeps each of its
levels as one string of hex digests, so a parent is the hash of a fixed-width
piece of it, and the siblings of a node are the pieces beside it. The tops of
the blocks are the leaves of the next round. Any number of rows thus takes a few
rounds, and a task never holds more than some blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.text import bound, stored

FAN_OUT = 3
LEVELS = 6
BLOCK = FAN_OUT**LEVELS
# Hex characters of a digest.
WIDTH = 64

PATH = "array<struct<left:string,right:string>>"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash of a row: each field as its UTF-8 byte count, a colon and its value, or ``-`` where it is NULL."""
    values = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path in one string, level by level, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _numbered(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """``position`` of each row within its ``group`` from 0, and the ``size`` of the group.

    Rows are sorted over all tasks, so a group may be of any size. Only the counts
    per group and task are summed up.
    """
    ordered = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed = stored(spark, ordered.withColumn("place", F.monotonically_increasing_id()), "ordered_leaves")
    # Such an id holds the number of the task above these bits.
    placed = placed.withColumn("task", F.shiftright("place", 33))
    per_task = placed.groupBy("group", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    so_far = F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    starts = per_task.select("group", "task", (so_far - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return placed.join(starts, ["group", "task"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _piece(level: Column, start: Column, n: Column) -> Column:
    """``n`` digests of a level from node ``start`` on."""
    return F.substring(level, (start * WIDTH + 1).cast("int"), (n * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (WIDTH * FAN_OUT)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_piece(level, i * FAN_OUT, F.lit(FAN_OUT)), 256)), "").cast("binary")


def _levels(leaves: Column, height: Column) -> Column:
    """The levels of a block from its leaves to its top."""
    steps = F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), height)
    return F.aggregate(steps, F.array(leaves), lambda levels, _: F.concat(levels, F.array(bound(F.element_at(levels, -1), _parents))))


def _path(levels: Column, place: Column) -> Column:
    """What stands beside a leaf of a block and beside each of its parents, below the top."""

    def beside(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FAN_OUT), height)).cast("int")
        child = node % FAN_OUT
        return F.struct(
            _piece(level, node - child, child).cast("string").alias("left"),
            _piece(level, node + 1, FAN_OUT - 1 - child).cast("string").alias("right"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _climbed(spark: SparkSession, nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``item``, ``path``, ``subroot`` and ``root`` for nodes of ``group, position, size, digest, item``.

    ``above`` takes ``group, subroot`` and adds the ``path`` from there to the ``root``.
    """
    block = F.floor(F.col("position") / BLOCK).alias("block")
    members = F.sort_array(F.collect_list(F.struct("position", "digest", "item"))).alias("members")
    # A group of several blocks has more than one node up to the tops of its blocks.
    height = sum((F.col("size") > FAN_OUT**k).cast("int") for k in range(LEVELS))
    leaves = F.array_join("members.digest", "").cast("binary")
    blocks = nodes.groupBy("group", block, "size").agg(members).withColumn("levels", _levels(leaves, height))
    blocks = stored(spark, blocks, "manifest_blocks")
    top = F.element_at("levels", -1).cast("string")
    if largest <= BLOCK:
        upper, key = above(blocks.select("group", top.alias("subroot"))), ["group"]
    else:
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        tops = blocks.select("group", F.col("block").alias("position"), size, top.alias("digest"), F.struct("group", "block").alias("item"))
        higher = _climbed(spark, tops, -(-largest // BLOCK), above)
        upper, key = higher.select("item.*", "path", "subroot", "root"), ["group", "block"]
    own = F.transform("members", lambda m: F.struct(m["item"].alias("item"), _path(F.col("levels"), (m["position"] % BLOCK)).alias("own")))
    rows = blocks.select("group", "block", F.inline(own))
    return rows.join(upper, key).select("item", F.concat("own", "path").alias("path"), "subroot", "root")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def manifest(spark: SparkSession, rows: DataFrame, key: str, group: str, fields: Sequence[str]) -> DataFrame:
    """``key, copy, leaf, path, subroot, root`` for every row.

    ``path`` holds the siblings on the way from the leaf over the ``subroot`` of
    its group to the ``root``. Leaves are ordered by key within a group, NULL
    first, and groups by name, the NULL group first. Keys should be unique; rows
    that share one are ordered by digest and told apart by ``copy``, from 1. An
    empty table has an empty manifest. Other columns of the rows don't matter.
    """
    # A mark before each name keeps the NULL group apart from one with an empty name, and first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group")
    leaves = _digests(rows, key, fields, name)
    numbered = _numbered(spark, leaves, ["key", "digest"])
    nodes = numbered.select("group", "position", "size", "digest", F.struct("key", "copy", "digest").alias("item"))

    def groups(tops: DataFrame) -> DataFrame:
        named = tops.select(F.lit("").alias("group"), F.col("subroot").alias("digest"), F.col("group").alias("name"))
        numbered = _numbered(spark, named, ["name"])
        nodes = numbered.select("group", "position", "size", "digest", F.struct("name", "digest").alias("item"))
        root = lambda top: top.select("group", F.array().cast(PATH).alias("path"), "subroot", F.col("subroot").alias("root"))
        paths = _climbed(spark, nodes, _largest(nodes), root)
        return paths.select(F.col("item.name").alias("group"), "path", F.col("item.digest").alias("subroot"), "root")

    found = _climbed(spark, nodes, _largest(nodes), groups)
    return found.select(F.col("item.key").alias(key), "item.copy", F.col("item.digest").alias("leaf"), "path", "subroot", "root")


def _digests(rows: DataFrame, key: str, fields: Sequence[str], *more: Column) -> DataFrame:
    """``key``, ``digest`` and ``copy``, the place among rows of the same key."""
    digests = rows.select(F.col(key).alias("key"), leaf_digest(fields).alias("digest"), *more)
    return digests.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("digest")))


def verify(listed: DataFrame, rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """A manifest with the ``folded_root`` that each row of a copy of the dataset leads to, and whether it is the root.

    A row that is missing from the copy has no folded root and isn't verified.
    Rows that only the copy has are not listed. Where rows share a key, a change
    to one may fail the others.
    """
    found = _digests(rows, key, fields).select(F.col("key").alias("__key"), F.col("copy").alias("__copy"), F.col("digest").alias("__found"))
    same = listed[key].eqNullSafe(F.col("__key")) & (F.col("copy") == F.col("__copy"))
    checked = listed.join(found, same, "left").withColumn("folded_root", folded(F.col("__found"), F.col("path")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("__key", "__copy", "__found")
