"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. If two differ in at most ``max_bits`` bits, at most
that many of their 8 bytes differ, so they share at least ``8 - max_bits`` bytes
at the same positions. An inverted index over positions and byte values brings
such pairs together: fingerprints under one entry have their shared bytes
tallied, pairs that reach the guaranteed minimum stay, and their bits are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.components import connected_components
from daytally.llm.text import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Bytes that an index entry holds at once. One byte alone would put 1/256 of all
# fingerprints under an entry; four keep the entries short at any size.
ENTRY_BYTES = 4

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words.

    Each bit says whether more than half the hashes of the text's shingles have
    it. A text with fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    size = min(size, len(tokens))
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), size) for t in texts), pa.int64())

    return docs.withColumn("fingerprint", of_texts(F.col("text").cast("string")))


def near_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all prints of one index entry which reach each other there.

    A print is compared with those not yet reached, all at once, and leaves the
    comparison when it is reached. So a group of near copies costs about one
    comparison per member and gives one link less than it has members.
    """
    left, links = np.sort(prints), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            differing = left ^ here
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                links.append((np.full(len(reached), here), reached))
                queue.extend(reached)
    return links


def _entry_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each entry of a stream of rows ordered by entry."""

    def links_of(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(held, axis=1)
        starts = np.flatnonzero(np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        found = []
        for start, n in zip(starts[sizes > 1], sizes[sizes > 1]):
            found += near_links(rows[2, start : start + n].view(np.uint64), max_bits)
        if found:
            a, b = (np.concatenate([pair[i] for pair in found]).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        # The last entry may go on in the next batch.
        inside = (rows[:2] == rows[:2, -1:]).all(axis=0)
        cut = len(inside) - int(np.argmin(inside[::-1])) if not inside.all() else 0
        if held and (cut or (held[-1][:2, -1] != rows[:2, 0]).any()):
            yield from links_of([*held, rows[:, :cut]])
            held = []
        elif cut:
            yield from links_of([rows[:, :cut]])
        held.append(rows[:, cut:])
    if held:
        yield from links_of(held)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the fingerprints within ``max_bits`` bits, directly or by others.

    ``prints`` has distinct fingerprints in a column ``fingerprint``. Among any
    ``max_bits + ENTRY_BYTES`` positions a wanted pair shares at least
    ``ENTRY_BYTES``, so every choice of that many of them is an index entry.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7")
    held = min(ENTRY_BYTES, 8 - max_bits)
    masks = [sum(255 << 8 * p for p in chosen) for chosen in combinations(range(max_bits + held), held)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("entry"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bytes")) for i, m in enumerate(masks)]))
    index = prints.select("fingerprint", entries.alias("e")).select("e.entry", "e.bytes", "fingerprint")
    ordered = index.repartition("entry", "bytes").sortWithinPartitions("entry", "bytes")
    return ordered.mapInArrow(lambda batches: _entry_links(batches, max_bits), "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints at most ``max_bits`` bits apart. Equal fingerprints are
    linked, also those of texts that are NULL or have no words (0). A component
    whose ids are all NULL has a NULL id. Repeated rows are linked to
    themselves, and an empty table gives no rows.
    """
    prints = stored(spark, with_fingerprints(docs.select("doc_id", "text"), size).select("doc_id", "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(spark, fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(spark: SparkSession, docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document of smallest id from each group of near duplicates, with all its columns.

    Ids are expected to be unique: rows that repeat the id of a document that
    stays all stay. Documents without an id are kept.
    """
    groups = near_duplicates(spark, docs, size, max_bits)
    surplus = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__surplus")).distinct()
    return docs.join(surplus, docs["doc_id"] == F.col("__surplus"), "left_anti")
