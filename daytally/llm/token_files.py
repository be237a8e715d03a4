"""Token-id files in patched frame-of-reference blocks.

A file row holds one segment: the ids of some consecutive documents. Ids are cut
into blocks of 128. A block stores its smallest id and, for each id, the
difference in a bit width that suffices for most of them; the few larger
differences stand in an exception list. An index gives the place where each
block starts, so any stretch of ids can be read without decoding the rest.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.session import run_folder

BLOCK = 128
# Share of a block's ids that its bit width must hold; the others are exceptions.
WIDTH_PERCENTILE = 90
END_ID = 1
SEGMENT_TOKENS = 1 << 20
MAGIC = b"PFR1"

# Most words repeat, so their ids are remembered. A worker remembers up to this many words, and as
# many older ones; those it doesn't meet again are forgotten.
REMEMBERED_WORDS = 500_000
# Marks at the end of a word, after an ASCII letter or digit, are coded apart from it, so the word can be looked up alone.
# Special tokens hold < | >, so words with these stay whole.
LAST_MARKS = regex.compile(rb"(?<=[A-Za-z0-9])([!-/:;=?@\[-`{}~]++)(?=[ \n]|$)")

WORD_END = "</w>"

SEGMENT = "part int, before long, doc_ids array<long>, ends array<long>, tokens long, data binary"


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.concatenate((ids, np.repeat(ids[-1:], blocks * BLOCK - n))).astype(np.uint32).reshape(blocks, BLOCK)
    lowest = padded.min(axis=1, initial=np.iinfo(np.uint32).max)
    above = padded - lowest[:, None]
    usual = np.partition(above, BLOCK * WIDTH_PERCENTILE // 100 - 1, axis=1)[:, BLOCK * WIDTH_PERCENTILE // 100 - 1]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    outliers = above >> np.minimum(widths, 31)[:, None] > (widths == 32)[:, None]
    block_of, place = np.nonzero(outliers)
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * BLOCK // 8)))
    payload = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        bits = np.unpackbits(above[chosen].astype(">u4").view(np.uint8).reshape(len(chosen), BLOCK, 4), axis=2)[:, :, 32 - width :]
        packed = np.packbits(bits.reshape(len(chosen), -1), axis=1)
        payload[starts[chosen][:, None] + np.arange(packed.shape[1])] = packed
    exceptions = np.searchsorted(block_of, np.arange(blocks + 1))
    parts = (
        lowest.astype("<u4"), widths, starts.astype("<u8"), exceptions.astype("<u4"),
        place.astype(np.uint8), above[outliers].astype("<u4"), payload,
    )
    return MAGIC + struct.pack("<QQ", n, len(place)) + b"".join(x.tobytes() for x in parts)


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode ids ``first`` to ``last`` (exclusive), reading only the blocks that hold them."""
    if data[:4] != MAGIC:
        raise ValueError("not a token segment")
    n, n_exceptions = struct.unpack_from("<QQ", data, 4)
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    blocks, at = -(-n // BLOCK), 20

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    lowest, widths, starts, exceptions = take("<u4", blocks), take("u1", blocks), take("<u8", blocks + 1), take("<u4", blocks + 1)
    place, larger = take("u1", n_exceptions), take("<u4", n_exceptions)
    payload = np.frombuffer(data, np.uint8, offset=at)
    a, b = first // BLOCK, -(-last // BLOCK)
    above = np.zeros((b - a, BLOCK), np.uint32)
    for width in np.unique(widths[a:b][widths[a:b] > 0]):
        chosen = np.flatnonzero(widths[a:b] == width)
        packed = payload[starts[a:b][chosen].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(chosen), BLOCK, 32), np.uint8)
        bits[:, :, 32 - width :] = np.unpackbits(packed, axis=1).reshape(len(chosen), BLOCK, width)
        above[chosen] = np.packbits(bits, axis=2).reshape(len(chosen), -1).view(">u4")
    low, high = exceptions[a], exceptions[b]
    of_block = np.repeat(np.arange(b - a), np.diff(exceptions[a : b + 1].astype(np.int64)))
    above[of_block, place[low:high]] = larger[low:high]
    ids = (above + lowest[a:b, None]).reshape(-1)
    return ids[first - a * BLOCK : last - a * BLOCK]


class WordIds:
    """The ids of words, remembered from one call to the next."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # Tokens that end a word say so in the vocabulary.
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def of(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of these words, among others."""
        new = words.difference(self.recent)
        if len(self.recent) + len(new) > REMEMBERED_WORDS:
            self.older, self.recent, new = self.recent, {}, words
        again = new.intersection(self.older)
        self.recent.update((w, self.older[w]) for w in again)
        self.recent.update(self.encode(list(new - again)))
        return self.recent

    def encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, from calls that code many words at a time.

        A word of letters alone has one last token, which shows where it stops.
        Other words get a NUL word after each. What neither tells apart is coded
        word by word.
        """
        texts = {w: w.decode() for w in words}
        letters, others = [], []
        for w, text in texts.items():
            if text.isalpha():
                letters.append(w)
            elif "\0" not in text and "<" not in text:
                others.append(w)
        coded: dict[bytes, bytes] = {}
        mark = self.tokenizer.encode("\0", add_special_tokens=False).ids
        for group, gap in ((letters, " "), (others, " \0 ")):
            for start in range(0, len(group), 2000):
                chosen = group[start : start + 2000]
                text = "".join(texts[w] + gap for w in chosen)
                ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
                last = self.ends_word[ids] if group is letters else ids == mark[-1]
                stops = np.flatnonzero(last)
                if len(stops) == len(chosen) and len(mark) == 1:
                    starts = [0, *(4 * stops[:-1] + 4).tolist()]
                    raw, stops = ids.tobytes(), (4 * stops + 4 * (group is letters)).tolist()
                    coded.update((w, raw[a:b]) for w, a, b in zip(chosen, starts, stops))
        rest = [w for w in words if w not in coded]
        for w, e in zip(rest, self.tokenizer.encode_batch_fast([texts[w] for w in rest], add_special_tokens=False)):
            coded[w] = np.array(e.ids, "<u4").tobytes()
        return coded


@lru_cache(maxsize=2)
def _words_of(path: str) -> WordIds:
    return WordIds(path)


def encode_texts(texts: list[str | None], tokenizer_path: str) -> list[bytes]:
    """The ids of each text as little-endian 32-bit integers.

    The tokenizer must treat white space as the end of a word and nothing more,
    as vocabularies with word-end marks do. Then a text's ids are those of its
    words, one after the other.
    """
    split = [LAST_MARKS.sub(rb" \1", (t or "").encode()).split() for t in texts]
    ids = _words_of(tokenizer_path).of(set().union(*split))
    return [b"".join(map(ids.__getitem__, words)) for words in split]


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId(), 0
    end = struct.pack("<I", end_id)
    schema = pa.schema([
        ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())), ("tokens", pa.int64()), ("data", pa.binary()),
    ])
    doc_ids: list[int | None] = []
    held: list[bytes] = []
    size = 0

    def segment() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        ends = np.cumsum([len(x) // 4 for x in held]).tolist()
        columns = [[part], [before], [doc_ids], [ends], [len(ids)], [pack(ids)]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    for batch in batches:
        for start in range(0, len(batch), 500):
            piece = batch.slice(start, 500)
            for doc_id, ids in zip(piece.column(0).to_pylist(), encode_texts(piece.column(1).to_pylist(), tokenizer_path)):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    before, doc_ids, held, size = before + size, [], [], 0
    if held:
        yield segment()


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, path: str | None = None, end_id: int = END_ID) -> str:
    """Tokenize every document and write the ids in ascending ``doc_id`` order; returns the folder.

    ``end_id`` follows each document, so a NULL or empty text gives that id
    alone. Rows without a ``doc_id`` come first, and repeated rows are written
    as often as they occur. Texts are put in order before they are tokenized,
    so each is tokenized once and its ids go straight into the file.
    """
    path = path or run_folder(spark, "token_files")
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _segments(batches, tokenizer_path, end_id), SEGMENT).write.parquet(path)
    return path


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["data"]).astype("<u4")
            ends = row["ends"]
            starts = [0, *ends[:-1]]
            raw = ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["offset"] + row["before"] + a for a in starts], pa.int64()),
                    pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                    pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Segments know what came
    before them in their part, so only the parts' totals (one row per write
    task) are summed up here.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return segments.join(F.broadcast(offsets), "part").select("doc_ids", "ends", "before", "offset", "data").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
