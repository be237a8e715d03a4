"""Removal of repeated passages by prefix-free parsing.

A passage repeats if a string of 100 bytes also starts earlier in the corpus.
A suffix array would bring equal strings together, but one over the whole corpus
is far too large. Prefix-free parsing makes two small ones out of it:

- A rolling hash picks trigger places that depend on the nearby bytes alone, so
  equal passages are cut into equal phrases wherever they stand. Every 100-byte
  string belongs to the one phrase whose trigger it holds.
- The order of the parse: phrases, each taken with the 99 bytes after it, are
  brought together by value. All strings of a phrase that occurred before are
  repeats, and a phrase whose trigger occurs nowhere else has none. In highly
  repetitive text this settles nearly everything.
- The order of the dictionary: what is left are phrases that share a trigger and
  differ elsewhere, at the edges of passages. Their single strings are brought
  together by value in the same way.

Only equality matters here, so both orders sort 64-bit hashes of the strings and
not the strings. The combined order says for each string whether it is the first.

The corpus is held in compressed blocks of many documents. A block sends each
value at most once and few values per trigger, so a passage that fills a third
of the corpus costs a few entries per block. It gets back one or two bits per
entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.text import stored

MATCH = 100
# Bytes under the rolling hash. A trigger is the least hash among those that fit into a match.
SEED_BYTES = 50
# Text in one block. Blocks should grow with the corpus, up to what a task can hold several times.
BLOCK_BYTES = 4 << 20
# Different phrases of one trigger that a block sends. Strings of any further ones are looked at singly.
VARIANTS = 8
# Long texts are parsed in pieces of this many places.
PIECE = 1 << 18

_rng = np.random.default_rng(5)
_BYTE = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + MATCH, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each run of SEED_BYTES bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _UP[: len(data)], out=sums[1:])
    hashes = (sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * _DOWN[: len(data) - SEED_BYTES + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    return hashes ^ (hashes >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def parse(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of a text: where each one's strings start, and the hash of its trigger.

    The strings that start from one phrase's start up to the next one's share
    the trigger: the least hash inside them, the last one if several are equal.
    """
    data = np.frombuffer(text, np.uint8)
    total = len(data) - MATCH + 1
    starts, triggers, last = [], [], -1
    for at in range(0, total, PIECE):
        hashes = rolling_hashes(data[at : at + PIECE + MATCH - 1])
        # The low bits hold the place, counted from the end, so that the last of equal hashes is least.
        places = np.arange(len(hashes), 0, -1, dtype=np.uint64)
        marked = (hashes >> np.uint64(20) << np.uint64(20)) | places
        least = _least(marked, MATCH - SEED_BYTES + 1)
        trigger = len(hashes) - (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([trigger[0] + at != last], trigger[1:] != trigger[:-1])))
        starts.append(new + at)
        triggers.append(hashes[trigger[new]])
        last = int(trigger[-1]) + at
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(triggers)


class Block:
    """The documents of one block in id order, and the phrases of all of them."""

    def __init__(self, doc_ids: list[int | None], sizes: list[int], data: bytes):
        raw = pa.decompress(data, decompressed_size=sum(sizes), codec="zstd", asbytes=True) if data else b""
        ends = np.cumsum([0, *sizes])
        order = sorted(range(len(doc_ids)), key=lambda i: (doc_ids[i] is not None, doc_ids[i] or 0))
        self.doc_ids = [doc_ids[i] for i in order]
        self.texts = [raw[ends[i] : ends[i + 1]] for i in order]
        # A missing id comes before all others.
        self.rank = np.array([-(1 << 63) if d is None else d for d in self.doc_ids], np.int64)
        parsed = [parse(t) for t in self.texts]
        self.doc = np.repeat(np.arange(len(parsed)), [len(s) for s, _ in parsed])
        self.start = np.concatenate([s for s, _ in parsed]) if parsed else np.zeros(0, np.int64)
        self.stop = np.concatenate([np.append(s[1:], len(t) - MATCH + 1)[: len(s)] for (s, _), t in zip(parsed, self.texts)])
        # A trigger is the least of many hashes, so its high bits are nearly all alike; the low ones tell triggers apart.
        self.trigger = np.concatenate([t for _, t in parsed]).astype(np.uint32)
        digest = xxhash.xxh3_64_intdigest
        values = [
            digest(text[a : b + MATCH - 1])
            for text, (s, _) in zip(self.texts, parsed)
            for a, b in zip(s.tolist(), [*s[1:].tolist(), len(text) - MATCH + 1])
        ]
        self.value = np.array(values, np.uint64)

    def phrase_entries(self) -> tuple[np.ndarray, ...]:
        """The different phrases: trigger, value and rank of the first document that has each.

        Of one trigger only those of the VARIANTS least values are there. Also
        returns the entry of each phrase of the block (-1 if it has none), and
        whether the phrase is the block's first of its value.
        """
        _, at, same = np.unique(self.value, return_index=True, return_inverse=True)
        first = np.zeros(len(self.value), bool)
        first[at] = True
        trigger = self.trigger[at]
        order = np.argsort(trigger, kind="stable")
        begins = np.concatenate(([True], trigger[order[1:]] != trigger[order[:-1]])) if len(order) else np.zeros(0, bool)
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0)) if len(order) else order
        sent = order[place < VARIANTS]
        entry = np.full(len(at), -1)
        entry[sent] = np.arange(len(sent))
        return trigger[sent], self.value[at[sent]], self.rank[self.doc[at[sent]]], entry[same], first

    def strings(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, start and hash of every string of the chosen phrases."""
        counts = (self.stop - self.start)[phrases]
        doc = np.repeat(self.doc[phrases], counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.repeat(self.start[phrases], counts) + inside
        digest, texts = xxhash.xxh3_64_intdigest, self.texts
        hashes = [digest(texts[d][s : s + MATCH]) for d, s in zip(doc.tolist(), start.tolist())]
        return doc, start, np.array(hashes, np.uint64)


# Exchange of entries: a block deals its entries to buckets by hash, and each row holds those of one bucket.

ENTRIES = "block long, bucket int, ranks binary, keys binary, notes binary"
ANSWERS = "block long, bucket int, bits binary"


def _dealt(block: int, buckets: int, keys: np.ndarray, rank: np.ndarray, notes: np.ndarray) -> Iterator[dict]:
    for bucket, chosen in enumerate(_by_bucket(keys, buckets)):
        if len(chosen):
            yield {
                "block": block, "bucket": bucket, "ranks": _squeezed(rank[chosen]),
                "keys": keys[chosen].tobytes(), "notes": notes[chosen].tobytes(),
            }


def _by_bucket(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Indices of the keys of each bucket, in the order of the keys."""
    bucket = (keys.astype(np.uint64) * _MIX >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def _squeezed(ranks: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(ranks).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _expanded(data: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, n).T).view(np.int64).reshape(-1)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


_ENTRY_SCHEMA = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("ranks", pa.binary()), ("keys", pa.binary()), ("notes", pa.binary())])
_ANSWER_SCHEMA = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("bits", pa.binary())])


def _judged(batches: Iterator[pa.RecordBatch], key_type: type, judge: Callable) -> Iterator[pa.RecordBatch]:
    """Bring the entries of a partition's buckets together and answer each row."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    # Equal ranks (repeated ids) are told apart by their block.
    rows.sort(key=lambda r: (r["block"], r["bucket"]))
    keys = [np.frombuffer(r["keys"], key_type) for r in rows]
    ends = np.cumsum([len(k) for k in keys])
    rank = np.concatenate([_expanded(r["ranks"], len(k)) for r, k in zip(rows, keys)])
    notes = np.frombuffer(b"".join(r["notes"] for r in rows), np.uint64)
    answers = np.split(judge(np.concatenate(keys), rank, notes), ends[:-1])
    out = [{"block": r["block"], "bucket": r["bucket"], "bits": np.packbits(a).tobytes()} for r, a in zip(rows, answers)]
    yield _batch(out, _ANSWER_SCHEMA)


def _not_first(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    order = np.lexsort((rank, keys))
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later


def judge_phrases(triggers: np.ndarray, rank: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Two bits per entry: its phrase occurred before; other phrases share its trigger."""
    order = np.lexsort((values, triggers))
    t, v = triggers[order], values[order]
    group = np.cumsum(np.concatenate(([0], t[1:] != t[:-1])))
    differs = np.bincount(group[1:][(t[1:] == t[:-1]) & (v[1:] != v[:-1])], minlength=group[-1] + 1) > 0
    shared = np.zeros(len(triggers), bool)
    shared[order] = differs[group]
    return np.stack([_not_first(values, rank), shared], axis=1)


def judge_strings(keys: np.ndarray, rank: np.ndarray, _: np.ndarray) -> np.ndarray:
    """One bit per entry: its string occurred before."""
    return _not_first(keys, rank)


def _answers(row: dict, name: str, keys: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    """The answers to a block's entries, in the order of the entries."""
    got = {x["bucket"]: x["bits"] for x in row[name] or []}
    out = np.zeros((len(keys), bits), bool)
    for bucket, chosen in enumerate(_by_bucket(keys, buckets)):
        if len(chosen):
            flat = np.unpackbits(np.frombuffer(got[bucket], np.uint8), count=len(chosen) * bits)
            out[chosen] = flat.reshape(-1, bits)
    return out


def _settled(row: dict, buckets: int) -> tuple[Block, np.ndarray, np.ndarray]:
    """A block with its repeated phrases, and the phrases whose strings must be looked at singly."""
    block = Block(row["doc_ids"], row["sizes"], row["data"])
    triggers, _, _, entry, first = block.phrase_entries()
    # The last row stands for phrases without an entry: not known to repeat, and of a shared trigger.
    seen, shared = np.concatenate((_answers(row, "phrases", triggers, buckets, 2), [[False, True]])).T
    repeated = ~first | seen[entry]
    return block, repeated, ~repeated & shared[entry]


def _string_entries(block: Block, single: np.ndarray) -> tuple[np.ndarray, ...]:
    doc, start, hashes = block.strings(np.flatnonzero(single))
    keys, at = np.unique(hashes, return_index=True)
    return doc, start, hashes, keys, at


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents that follow one another in a partition."""
    number = TaskContext.get().partitionId() << 33
    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])
    doc_ids, texts, size = [], [], 0

    def row() -> pa.RecordBatch:
        data = pa.compress(b"".join(texts), codec="zstd", asbytes=True) if size else b""
        return _batch([{"block": number, "doc_ids": doc_ids, "sizes": [len(t) for t in texts], "data": data}], schema)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            doc_ids.append(doc_id)
            texts.append((text or "").encode())
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield row()
                number, doc_ids, texts, size = number + 1, [], [], 0
    if texts:
        yield row()


def _each(step: Callable[[dict], Iterator[dict]], schema: pa.Schema) -> Callable:
    """Apply ``step`` to each row, one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                out = list(step(batch.slice(i, 1).to_pylist()[0]))
                if out:
                    yield _batch(out, schema)

    return run


def _exchanged(spark: SparkSession, entries: DataFrame, key_type: type, judge: Callable, name: str) -> DataFrame:
    answers = entries.repartition("bucket").mapInArrow(lambda batches: _judged(batches, key_type, judge), ANSWERS)
    return stored(spark, answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias(name)), f"repeat_{name}")


def repeated_passages(spark: SparkSession, docs: DataFrame, with_text: bool = False) -> DataFrame:
    """What is left of each document without the bytes covered by strings that also start earlier.

    "Earlier" means a smaller ``doc_id``, or the same document and a smaller
    offset; strings have 100 bytes, lie within one document and are compared in
    the input, not in what is left. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans``, ``spans`` (start and end of each removed run, in
    bytes), ``kept_sha256`` and, if asked for, ``kept`` (the bytes left, which
    may begin or end inside a character). A NULL text counts as empty. Documents
    without an id come before all others, and among rows of the same id one
    counts as the first. An empty table gives no rows.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = stored(spark, texts.mapInArrow(_packed, "block long, doc_ids array<long>, sizes array<long>, data binary"), "repeat_blocks")

    def phrases(row: dict) -> Iterator[dict]:
        block = Block(row["doc_ids"], row["sizes"], row["data"])
        triggers, value, rank, _, _ = block.phrase_entries()
        return _dealt(row["block"], buckets, triggers, rank, value)

    phrase_rows = blocks.mapInArrow(_each(phrases, _ENTRY_SCHEMA), ENTRIES)
    # Merge joins at every size: the answers grow with the corpus, so broadcasting them would only do for a small one.
    known = blocks.join(_exchanged(spark, phrase_rows, np.uint32, judge_phrases, "phrases").hint("merge"), "block", "left")

    def strings(row: dict) -> Iterator[dict]:
        block, _, single = _settled(row, buckets)
        doc, _, _, keys, at = _string_entries(block, single)
        return _dealt(row["block"], buckets, keys, block.rank[doc[at]], np.zeros(len(keys), "V0"))

    string_rows = known.mapInArrow(_each(strings, _ENTRY_SCHEMA), ENTRIES)
    known = known.join(_exchanged(spark, string_rows, np.uint64, judge_strings, "strings").hint("merge"), "block", "left")

    def results(row: dict) -> Iterator[dict]:
        block, repeated, single = _settled(row, buckets)
        doc, start, hashes, keys, at = _string_entries(block, single)
        again = np.ones(len(hashes), bool)
        again[at] = _answers(row, "strings", keys, buckets, 1)[:, 0]
        phrase_ends = np.searchsorted(block.doc, np.arange(len(block.texts) + 1))
        string_ends = np.searchsorted(doc, np.arange(len(block.texts) + 1))
        for i, (doc_id, text) in enumerate(zip(block.doc_ids, block.texts)):
            mine, singles = slice(*phrase_ends[i : i + 2]), slice(*string_ends[i : i + 2])
            chosen = repeated[mine]
            begin = np.concatenate((block.start[mine][chosen], start[singles][again[singles]]))
            end = np.concatenate((block.stop[mine][chosen], start[singles][again[singles]] + 1)) + MATCH - 1
            spans = merged(begin, end)
            edges = [0, *spans.reshape(-1).tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield {
                "doc_id": doc_id, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(spans),
                "spans": [{"start": a, "end": b} for a, b in spans.tolist()], "kept_sha256": sha256(kept).hexdigest(),
            } | ({"kept": kept} if with_text else {})

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("spans", pa.list_(span)), ("kept_sha256", pa.string())]
    ddl = "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start:long,end:long>>, kept_sha256 string"
    if with_text:
        fields, ddl = [*fields, ("kept", pa.binary())], f"{ddl}, kept binary"
    return known.mapInArrow(_each(results, pa.schema(fields)), ddl)


def merged(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Intervals joined where they touch or overlap, in order."""
    if not len(begin):
        return np.zeros((0, 2), np.int64)
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], begin[1:] > reach[:-1]))
    return np.stack([begin[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]], axis=1)
