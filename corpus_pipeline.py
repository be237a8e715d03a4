"""Preparation of a corpus for training, from raw documents to shards.

Each stage takes the documents that the stage before it kept and calls one
operator of ``daytally.llm``. ``run`` writes every stage's result to the shared
work folder and reads it back for the next one, so a lost executor costs only
the work of the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import classifier, decontamination, mixing, sharding, simhash
from daytally.llm.queries import training_labels
from daytally.llm.text import stored, word_count
from daytally.sources.tables import table_path


# Stages that add columns work on whole documents held in this one, so that no column of theirs is touched.
HELD = "__document"


def held(docs: DataFrame) -> Column:
    return F.struct(*docs.columns).alias(HELD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold. NULL texts are scored as empty ones."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = classifier.with_scores(docs.select("text", held(docs)), classifier.fit(docs, training_labels(labels)))
    return scored.where(F.col("score") >= classifier.THRESHOLD).select(f"{HELD}.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Documents without words are such a group."""
    return simhash.one_of_each(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. NULL and empty texts stay."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions; a document may be taken up to three times. NULL is a source too."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), held(docs))
    return mixing.taken(mixing.mix(spark, sized)).select(f"{HELD}.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and its place there; earlier columns ``size``, ``shard`` and ``slot`` are replaced."""
    return sharding.shard(spark, docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
