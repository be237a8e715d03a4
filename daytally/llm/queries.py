"""Ready-to-run reports of the text operators over a folder of tables.

Each function reads ``<root>/documents.parquet`` (and other tables where it
says so), applies one operator with its standard parameters to every whole
text, and returns a compact row per document: ids, counts and digests instead
of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import classifier, decontamination, licences, mixing, page_text, quality_rules, repeats, secrets, sharding
from daytally.llm import simhash, token_files
from daytally.llm.text import stored, word_count
from daytally.sources.tables import table_path

# One labelled row in this many is held out, to measure the classifier on.
HELD_OUT_SHARE = 5
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts of the known shapes, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(secrets.listed(F.col("known_secrets")), 256).alias("base_sha256"),
        secrets.listed(F.concat("known_secrets", "random_secrets")).alias("spans"),
        F.size("random_secrets").cast("long").alias("n_random"),
    )


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for each document."""
    judged = quality_rules.judge(_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of ``benchmark`` items, and a digest of the items."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    report = decontamination.passage_report(documents, _table(spark, root, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states, and the known licence sentences it holds."""
    found = licences.find_licences(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("sentence_ids").alias("n_sentences"), "sentence_ids", "licences")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    size = word_count(F.col("text"))
    sizes = stored(spark, _table(spark, root, "documents").select("doc_id", "source", size.alias("size")), "document_sizes")
    mixed = mixing.mix(spark, sizes)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from the token files written for it.

    The vocabulary file is looked for in the folder named by ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = token_files.write_tokens(spark, _table(spark, root, "documents"), vocabulary)
    return token_files.read_documents(spark, path)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that a classifier may learn from; the others are held out."""
    return labels.where(~_held_out())


def _held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(HELD_OUT_SHARE)) == 0


def quality_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document from a classifier fitted on the labels that aren't held out."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = classifier.fit(documents, training_labels(_table(spark, root, "labels")))
    return classifier.with_scores(documents, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= classifier.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(spark, _table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of each document when all are spread over shards of near equal size."""
    checked = _table(spark, root, "documents").select("doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return sharding.shard(spark, checked).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that repeat an earlier passage of 100 bytes or more, and a digest of the rest."""
    found = repeats.repeated_passages(spark, _table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def main_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page in ``pages``, without menus, adverts and other furniture."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return page_text.with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
