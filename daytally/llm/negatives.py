"""Hard negatives for contrastive training, from scores of all vectors against chosen anchors.

Vectors hold whole numbers, so scores are exact and ties are real. Anchors and
candidates are dealt into tiles, and every pair of tiles is one group of a Spark
job. A task multiplies its tiles by Strassen's scheme and keeps a small heap per
anchor; heaps of the same anchor then merge over all tiles. The first pass finds
the positives, the second the negatives in the score window that each positive
opens.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.text import stored

# Rows of a tile, about. A pair of tiles is the work of one task.
TILE_ROWS = 8192
# Anchors multiplied at a time; their scores against a whole tile take 32 MB.
ANCHOR_ROWS = 512
# Strassen's scheme halves tiles until a side is this short; then plain products are faster.
SHORTEST_SIDE = 256
# Doubles hold every whole number below this.
EXACT = 1 << 53
# Marks scores that don't count. Real scores stay above it.
NONE = np.iinfo(np.int64).min

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive.
WINDOW = (50, 95)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact matrix product of whole numbers, by Strassen's seven products of half the size.

    Odd sides get a zero row or column for the halving. Sums are taken in 64-bit
    integers. Small tiles are multiplied in doubles if no sum can leave their
    exact range, else in integers.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, columns) <= SHORTEST_SIDE or inner < 2:
        return _plain(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = m1 + m4 - m5 + m7
    out[:r, c:] = m3 + m5
    out[r:, :c] = m2 + m4
    out[r:, c:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def _plain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    largest = int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1]
    if largest < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def usable(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id, label, vector``, with each component x of the embedding as the whole number floor(scale * x).

    Rows without id, label or vector are left out, and so are those with a
    component that is NULL or not finite. An empty vector scores 0 everywhere.
    """
    components = F.col("embedding").cast("array<double>")
    finite = F.forall(components, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    filled = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    return vectors.where(filled & finite).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform(components, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return out


def _width(table: pa.Table) -> int:
    return int(np.diff(table["vector"].combine_chunks().offsets.to_numpy()).max(initial=0))


def _heap(scores: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the ``size`` greatest scores of each row, leftmost first on ties."""
    every = np.arange(len(scores))
    rows, columns, values = [every[:0]], [every[:0]], [every[:0]]
    for _ in range(min(size, scores.shape[1])):
        column = scores.argmax(axis=1)
        value = scores[every, column]
        real = value > NONE
        rows.append(every[real])
        columns.append(column[real])
        values.append(value[real])
        scores[every, column] = NONE
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(values)


def _scored(anchors: DataFrame, candidates: DataFrame, keep: Callable[[pa.Table, pa.Table, np.ndarray], list[dict]], names: list[str]) -> DataFrame:
    """What ``keep`` picks from the scores of every anchor against every candidate; all columns are long.

    A row is copied once for each tile of the other side. Tiles are dealt by a
    hash of the id, so none grows with the data or with a frequent vector.
    """
    n_anchors, n_candidates = (max(ceil(side.count() / TILE_ROWS), 1) for side in (anchors, candidates))

    def dealt(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(other, copies)

    schema = pa.schema([(name, pa.int64()) for name in names])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        width = max(_width(left), _width(right))
        turned = np.ascontiguousarray(_matrix(right["vector"], width).T)
        found = []
        for start in range(0, len(left), ANCHOR_ROWS):
            some = left.slice(start, ANCHOR_ROWS)
            found += keep(some, right, product(_matrix(some["vector"], width), turned))
        return pa.concat_tables([schema.empty_table(), *[pa.table(part, schema) for part in found]])

    left = dealt(anchors, "a", n_anchors, "c", n_candidates).groupBy("a", "c")
    right = dealt(candidates, "c", n_candidates, "a", n_anchors).groupBy("a", "c")
    return left.cogroup(right).applyInArrow(run, ", ".join(f"{name} long" for name in names))


def _best(rows: DataFrame, keys: list[str], score: str, tie: str, size: int) -> DataFrame:
    """The heaps of all tiles merged: the first ``size`` rows of each key, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(tie))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def nearest_of_label(anchors: DataFrame, candidates: DataFrame, size: int = POSITIVES) -> DataFrame:
    """``anchor_id, positive_id, positive_score, rank``: the highest-scoring other rows of each anchor's label."""

    def keep(some: pa.Table, tile: pa.Table, scores: np.ndarray) -> list[dict]:
        ids, others = some["id"].to_numpy(), tile["id"].to_numpy()
        same = some["label"].to_numpy()[:, None] == tile["label"].to_numpy()
        row, column, value = _heap(np.where(same & (ids[:, None] != others), scores, NONE), size)
        return [{"anchor_id": ids[row], "positive_id": others[column], "positive_score": value}]

    found = _scored(anchors, candidates, keep, ["anchor_id", "positive_id", "positive_score"])
    return _best(found, ["anchor_id"], "positive_score", "positive_id", size)


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id, label, vector`` as ``usable`` makes them. An anchor's
    positives are its highest-scoring other rows of the same label. The
    negatives of each are the highest-scoring rows of other labels whose scores
    lie within the window, in percent of the positive's score. Ties go to the
    smaller id. Anchors without positives, positives without negatives and empty
    tables give no rows. Rows that repeat an id count as the same vector when an
    anchor looks for others.
    """
    anchors = vectors.where(is_anchor)
    listed = nearest_of_label(anchors, vectors, positives).groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("found"))
    low, high = window

    def keep(some: pa.Table, tile: pa.Table, scores: np.ndarray) -> list[dict]:
        ids, others = some["id"].to_numpy(), tile["id"].to_numpy()
        scores = np.where(some["label"].to_numpy()[:, None] != tile["label"].to_numpy(), scores, NONE)
        ends = [_matrix(some[name], positives) for name in ("positive_ids", "positive_scores")]
        sizes = np.diff(some["positive_ids"].combine_chunks().offsets.to_numpy())
        out = []
        for k in range(positives):
            has = np.flatnonzero(sizes > k)
            positive, score = (end[has, k] for end in ends)
            least, most = -(-low * score // 100), high * score // 100
            inside = (scores[has] >= least[:, None]) & (scores[has] <= most[:, None])
            row, column, value = _heap(np.where(inside, scores[has], NONE), negatives)
            out.append({
                "anchor_id": ids[has][row],
                "positive_id": positive[row],
                "negative_id": others[column],
                "positive_score": score[row],
                "negative_score": value,
            })
        return out

    lists = [F.col(f"found.positive_{name}").alias(f"positive_{name}s") for name in ("id", "score")]
    with_positives = stored(spark, anchors.join(listed, "id").select("id", "label", "vector", *lists), "anchors_with_positives")
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    best = _best(_scored(with_positives, vectors, keep, names), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
