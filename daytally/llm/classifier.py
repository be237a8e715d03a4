"""Quality classifier on document statistics.

Random Fourier features stand in for a Gaussian kernel over a few statistics of
a document. Ridge regression on them needs only the sums of their products,
which tasks add up over their rows. Isotonic regression then turns the raw
values into probabilities; it uses values of rows that the regression behind
them has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 192
BANDWIDTH = 4.0
RIDGE = 1.0
FOLDS = 4
SEED = 11
# The classifier is fitted on at most about this many labelled rows, chosen by a hash of their ids.
MAX_LABELLED_ROWS = 100_000
# Tasks that sum up products; each sends one small matrix per fold to the driver.
SUMMING_TASKS = 8
THRESHOLD = 0.3

MARKS = np.frombuffer(b"#*$%&|<>@{}[]\\^~_=+", np.uint8)


def statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text that don't depend on its language."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256).astype(np.float64)
    tokens = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    n, n_words, n_lines = max(len(data), 1), max(len(tokens), 1), max(len(lines), 1)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    used = counts[counts > 0] / n
    return np.array([
        np.log1p(len(tokens)),
        np.log1p(n / n_words),
        upper / max(upper + lower, 1),
        digits / n,
        np.sqrt(counts[MARKS].sum() / n_words),
        np.sqrt(counts[[33, 63]].sum() / n_words),
        counts[[44, 46]].sum() / n_words,
        counts[128:].sum() / n,
        len(set(tokens)) / n_words,
        np.sqrt(sum(map(eq, tokens, tokens[1:])) / n_words),
        np.sqrt(1 - len(set(zip(tokens, tokens[1:], tokens[2:]))) / max(len(tokens) - 2, 1)) if len(tokens) > 2 else 0.0,
        len(set(lines)) / n_lines,
        np.log1p(n_words / n_lines),
        -(used * np.log(used)).sum(),
    ])


N_STATISTICS = 14


@dataclass(frozen=True)
class Classifier:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    # Raw values and the probability at each; between them it is interpolated.
    at: np.ndarray
    probability: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of statistics."""
        raw = fourier(self.mean, self.scale, stats) @ self.weights
        return np.interp(raw, self.at, self.probability)


def fourier(mean: np.ndarray, scale: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Random Fourier features with a constant; their products approximate a Gaussian kernel."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(N_STATISTICS, FEATURES)) / BANDWIDTH
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip((stats - mean) / scale, -8, 8) @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(stats), 1))])


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing probabilities of label 1, by pooling neighbours that are out of order.

    Each pool counts half a row of either label besides its own, so that none is
    certain. Returns the mean value of each pool and its probability.
    """
    pools: list[list[float]] = []
    order = np.argsort(values, kind="stable")
    for value, label in zip(values[order].tolist(), labels[order].tolist()):
        pools.append([value, label, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    probability = np.maximum.accumulate((table[:, 1] + 0.5) / (table[:, 2] + 1))
    return table[:, 0] / table[:, 2], probability


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, label, fold) to (statistics, label, fold)."""
    for batch in batches:
        stats = [statistics(t).tobytes() for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(stats, pa.binary()), batch.column(1), batch.column(2)], ["stats", "label", "fold"])


def _decoded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    stats = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, N_STATISTICS)
    return stats, batch.column(1).to_numpy().astype(np.float64), batch.column(2).to_numpy()


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Classifier:
    """Fit on the documents that have a label of 0 or 1.

    ``labels`` has ``doc_id`` and the label column; rows that lack either are
    ignored. The sample of labelled rows is small by the bound above, so it is
    sent to the documents and no text moves. Without labelled documents every
    score is 0.5.
    """
    wanted = labels.select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label")).where("__id IS NOT NULL AND label IN (0, 1)")
    share = min(1.0, MAX_LABELLED_ROWS / max(wanted.count(), 1))
    place = F.pmod(F.xxhash64("__id", F.lit(SEED)), F.lit(1 << 20))
    sample = wanted.where(place < int(share * (1 << 20)) if share < 1 else F.lit(True)).withColumn("fold", F.pmod(F.xxhash64("__id"), F.lit(FOLDS)).cast("int"))
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("__id"))
    rows = chosen.select("text", "label", "fold").mapInArrow(_with_statistics, "stats binary, label int, fold int")
    rows = rows.repartition(SUMMING_TASKS).persist()
    try:
        return _solve(rows)
    finally:
        rows.unpersist()


def _solve(rows: DataFrame) -> Classifier:
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, N_STATISTICS))
        for batch in batches:
            stats = _decoded(batch)[0]
            total += np.stack([np.full(N_STATISTICS, float(len(stats))), stats.sum(axis=0), (stats**2).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    n, first, second = sum(np.frombuffer(r["sums"]).reshape(3, -1) for r in rows.mapInArrow(moments, "sums binary").collect())
    if not n[0]:
        return Classifier(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean = first / n
    scale = np.sqrt(np.maximum(second / n - mean**2, 1e-6))
    width = FEATURES + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, width, width + 1))
        for batch in batches:
            stats, label, fold = _decoded(batch)
            waves = fourier(mean, scale, stats)
            both = np.hstack([waves, label[:, None]])
            for k in range(FOLDS):
                total[k] += waves[fold == k].T @ both[fold == k]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = np.zeros((FOLDS, width, width + 1))
    for row in rows.mapInArrow(products, "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"]).reshape(sums.shape)
    penalty = RIDGE * np.eye(width) / width

    def solved(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    unseen = np.stack([solved(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)])

    def raw_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats, label, fold = _decoded(batch)
            value = (fourier(mean, scale, stats) * unseen[fold]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(label)], ["value", "label"])

    pairs = np.array([tuple(r) for r in rows.mapInArrow(raw_values, "value double, label double").collect()])
    at, probability = isotonic(pairs[:, 0], pairs[:, 1])
    return Classifier(mean, scale, solved(sums.sum(axis=0)), at, probability)


def with_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score``, the probability of good quality, to every document.

    An earlier column of that name is replaced. NULL texts are scored as empty
    ones, and equal texts get equal scores.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        stats = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, N_STATISTICS)
        return pa.array(model.score(stats), pa.float64())

    return docs.withColumn("score", score(F.col("text").cast("string")))
