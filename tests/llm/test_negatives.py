"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain(rows, is_anchor):
    known = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, vector, label, _ in rows
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for i, label, vector in known:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), j, own) for j, own, other in known)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            inside = [(n, k) for n, k, own in scored if own != label and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("tile", [8192, 40])
def test_equals_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE_ROWS", tile)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0.1, 0.2, 8).round(1)], int(rng.integers(3)), "x") for i in range(120)]
    rows += [(200 + i, rows[0][1], i % 3, None) for i in range(12)]
    odd = [[None] * 8, [math.nan] * 8, [math.inf] * 8, None, [], [0.5, 0.5]]
    rows += [(300 + i, vector, 1, None) for i, vector in enumerate(odd)] + [(400, rows[0][1], None, None), (None, rows[0][1], 1, None)]
    vectors = negatives.usable(spark.createDataFrame(rows, SCHEMA))
    got = [tuple(r) for r in negatives.hard_negatives(spark, vectors, F.col("id") % 10 == 0).collect()]
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 100
    assert set(got) == want


def test_empty_table(spark):
    vectors = negatives.usable(spark.createDataFrame([], SCHEMA))
    assert negatives.hard_negatives(spark, vectors, F.col("id") == 0).isEmpty()


@pytest.mark.parametrize("shape", [(513, 65, 777), (300, 1, 300), (600, 64, 1100), (0, 4, 5), (1, 0, 1)])
@pytest.mark.parametrize("largest", [300, 1 << 28])
def test_product_is_exact(shape, largest):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
    assert (negatives.product(a, b) == a @ b).all()
