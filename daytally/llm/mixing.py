"""Mixing of sources to target weights by systematic sampling.

The documents of a source stand in a line, each as long as its expected number
of copies. A random offset places a comb with teeth at distance 1 over the
line, and a document is taken once for each tooth that it meets. The number
taken is thus right to within one copy for any stretch of the line, and since
the line is ordered by size, so is the number of words.

In a small source one large document may still decide. So each source tries some
offsets, and other orders of its line besides, and keeps the try whose words come
nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.text import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
SEED = 20240301
# Steps along the line of a source, one for each try. A step that shares no factor with the number
# of documents visits each once; where it does share one, the line keeps its order.
STEPS = (1, *[n for n in range(3, 310) if all(n % d for d in range(2, n))])


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES) -> DataFrame:
    """The number of words that each source should give: ``source``, ``source_size``, ``target``.

    Sources in code point order (NULL last) take the weights in turn and share
    the total size by them. A target stops at ``most`` times its source's size.
    The excess goes to the others by weight. In order of size over weight, the
    sources that stop are the first ones, so one pass over running sums finds
    them. There is one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    ranked = ranked.withColumn("full_at", F.col("source_size") * most / F.col("weight"))
    by_need = Window.orderBy("full_at", F.col("source").isNull(), "source")
    earlier, everything = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    total, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    # Words per unit of weight if the sources before this one have stopped and no other has.
    rate = (total - before(F.col("source_size") * most)) / (weight - before(F.col("weight")))
    judged = ranked.withColumn("rate", rate).withColumn("stops", F.col("full_at") <= rate)
    shared = F.min(F.when(~F.col("stops"), F.struct("full_at", "rate"))).over(everything)["rate"]
    target = F.when(F.col("stops"), F.col("source_size") * most).otherwise(shared * F.col("weight"))
    return judged.select("source", "source_size", target.alias("target"))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most: float = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words); its other
    columns are kept, and earlier ones of the added names are replaced.
    ``copies`` says how often the mix takes the document, from 0 to ``most``. A
    NULL source is a source of its own, a NULL size counts as 0, and repeated
    rows are taken as separate documents. The same input gives the same copies.

    The line of a source is a range partitioning by (source, size, doc_id), so
    a source of any size spreads over many tasks. It is written once with each
    row's place in its partition. What came before a partition is then a sum
    over a table of one row per source and partition.
    """
    docs = docs.drop("source_size", "target", "copies", "__at").withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
    line = docs.repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id")
    line = stored(spark, line.withColumn("__at", F.monotonically_increasing_id()), "mix_line")
    # The identifier holds the partition in its upper 31 bits and the row's place in the others.
    part = F.shiftright("__at", 33)
    pieces = line.groupBy("source", part.alias("part")).agg(F.count("*").alias("n"), F.min("__at").alias("first"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "length": F.sum("n").over(Window.partitionBy("source"))})
    targets = source_targets(line, weights, most)
    plan = pieces.join(targets, pieces["source"].eqNullSafe(targets["source"])).select(
        pieces["source"].alias("__source"), F.col("part").alias("__part"), "first", "before", "length", "source_size", "target"
    )
    placed = line.join(plan, line["source"].eqNullSafe(F.col("__source")) & (part == F.col("__part")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("before") + F.col("__at") - F.col("first")

    def copies(offset: Column, step: Column) -> Column:
        place = rank * F.when(F.col("length") % step == 0, F.lit(1)).otherwise(step) % F.col("length")
        return F.floor(offset + (place + 1) * expected) - F.floor(offset + place * expected)

    offsets = [F.pmod(F.xxhash64(F.lit(seed + k), "__source"), F.lit(1 << 20)) / float(1 << 20) for k in range(len(STEPS))]
    words = [F.sum(copies(offset, F.lit(step)) * F.col("size")).alias(f"words_{step}") for offset, step in zip(offsets, STEPS)]
    # The least distance from the target wins, and the smaller step on ties.
    tries = [F.struct(F.abs(F.col(f"words_{step}") - F.col("target")), F.lit(step).alias("step"), offset.alias("offset")) for offset, step in zip(offsets, STEPS)]
    chosen = placed.groupBy("__source", "target").agg(*words).select(F.col("__source").alias("__of"), F.array_min(F.array(*tries)).alias("__try"))
    plan = plan.join(chosen, F.col("__source").eqNullSafe(F.col("__of")))
    placed = line.join(plan, line["source"].eqNullSafe(F.col("__source")) & (part == F.col("__part")))
    taken_copies = copies(F.col("__try.offset"), F.col("__try.step")).cast("int").alias("copies")
    return placed.select(*[line[c] for c in docs.columns], F.col("source_size").cast("long").alias("source_size"), "target", taken_copies)


def taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mixed.where("copies > 0").withColumn("__copy", repeats).drop("__copy", "copies", "source_size", "target", "size")
