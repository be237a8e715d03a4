"""Removal of benchmark passages from training text.

The n-grams of the test items form a small set that every executor holds. Each
document is scanned once: hashes of all its word windows are looked up in that
set, and a hit counts only if the words themselves are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.text import bound, lower_ascii, window_hashes, word_count, words

# Digits, ASCII letters and everything beyond ASCII make words; text is lower-cased first.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
# An executor holds at most so many n-grams at once (about 150 bytes each). Larger sets
# are looked up in several blocks of this size, with a scan of the documents for each.
GRAMS_PER_BLOCK = 1_000_000
# Documents are scanned in runs of so many windows: each window's row carries the words of its run, not of the document.
WINDOWS_PER_RUN = 128


def word_runs(text: Column, length: int) -> Column:
    """The words of a text cut into runs, so that each window of ``length`` words lies whole in exactly one."""
    run = lambda w, i: F.slice(w, i * WINDOWS_PER_RUN + 1, WINDOWS_PER_RUN + length - 1)
    last = lambda w: F.floor(F.size(w) / WINDOWS_PER_RUN).cast("int")
    return bound(words(lower_ascii(text), GAP), lambda w: F.transform(F.sequence(F.lit(0), last(w)), lambda i: run(w, i)))


def item_grams(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The windows of every test item; an item shorter than a window is one gram of its own length."""
    taken = items.select("item_id", words(lower_ascii(F.col("text")), GAP).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - length + 1))
    grams = taken.select("item_id", length.alias("length"), "w", starts.alias("at")).select(
        "item_id", "length", F.slice("w", F.col("at"), F.col("length")).alias("gram")
    )
    hashes = F.transform("gram", lambda w: F.xxhash64(w))
    by_length = F.lit(None).cast("long")
    for n in range(1, size + 1):
        by_length = F.when(F.col("length") == n, F.get(window_hashes(hashes, n), F.lit(0))).otherwise(by_length)
    return grams.select("item_id", "length", F.concat_ws(" ", "gram").alias("gram"), by_length.alias("hash")).distinct()


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every place where a document holds a gram of a test item.

    Returns ``doc_id``, ``text_hash``, ``at`` (index of the first word),
    ``length`` (in words) and ``item_id``. Rows with equal doc_id and text give
    equal results, so those two identify a document.
    """
    grams = item_grams(items, size)
    counted = {row["length"]: row["n"] for row in grams.groupBy("length").agg(F.count("*").alias("n")).collect()}
    blocks = -(-sum(counted.values()) // GRAMS_PER_BLOCK)
    found = []
    for length in sorted(counted):
        # The text is hashed before its runs are dealt out, so once only.
        cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_runs(F.col("text"), length).alias("runs"))
        runs = cut.select("doc_id", "text_hash", F.posexplode("runs").alias("run", "w"))
        hashes = window_hashes(F.transform("w", lambda w: F.xxhash64(w)), length)
        windows = runs.select("doc_id", "text_hash", "run", "w", F.posexplode(hashes).alias("place", "hash"))
        at = (F.col("run") * WINDOWS_PER_RUN + F.col("place")).alias("at")
        for block in range(blocks):
            held = grams.where((F.col("length") == length) & (F.pmod("hash", F.lit(blocks)) == block))
            same = F.concat_ws(" ", F.slice("w", F.col("place") + 1, F.lit(length))) == F.col("gram")
            found.append(windows.join(F.broadcast(held), "hash").where(same).select("doc_id", "text_hash", at, "length", "item_id"))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, text_hash bigint, at int, length int, item_id bigint")
    return reduce(DataFrame.unionByName, found)


def passage_report(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words inside test passages and the items they come from.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as
    sorted strings) and ``contaminated``. A document of NULL or empty text has
    no words and no hits, and repeated rows get equal results.
    """
    ordered = F.array_sort(F.collect_set(F.struct("at", "length")))
    covered = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.greatest(acc["to"], x["at"] + x["length"]).alias("to"),
            (acc["n"] + F.greatest(x["at"] + x["length"] - F.greatest(acc["to"], x["at"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    hits = find_passages(docs, items, size).groupBy(F.col("doc_id").alias("id"), "text_hash").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        word_count(lower_ascii(F.col("text")), GAP).alias("n_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (counted["text_hash"] == hits["text_hash"])
    none = F.array().cast("array<string>")
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.coalesce("items", none).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that hold no passage of a test item, with all their columns."""
    hit = find_passages(docs, items, size).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    same = docs["doc_id"].eqNullSafe(hit["__id"]) & (F.xxhash64(docs["text"]) == hit["__hash"])
    return docs.join(hit, same, "left_anti")
