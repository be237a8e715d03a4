"""Connected components of a large graph, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.text import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it reaches) for every node with a link.

    ``links`` has two long columns, ``a`` and ``b``. In each round a node takes
    the smallest root among its neighbours, and then the root that this root has
    by now, so that the distance covered doubles. Every round is written to the
    shared work folder, which keeps plans short and survives lost executors.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    both = stored(spark, both, "component_links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root"))
    roots = stored(spark, roots.withColumn("moved", F.lit(True)), "component_roots")
    while not roots.where("moved").isEmpty():
        near = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        nearer = roots.select("node", F.col("root").alias("old")).join(near, "node").select("node", "old", F.least("old", "near").alias("mid"))
        jumps = roots.select(F.col("node").alias("mid"), F.col("root").alias("far"))
        roots = nearer.join(jumps, "mid", "left").select("node", F.least("mid", "far").alias("root"), "old")
        roots = stored(spark, roots.select("node", "root", (F.col("root") != F.col("old")).alias("moved")), "component_roots")
    return roots.select("node", "root")
