"""The hash-tree manifest against a plain tree over lists."""

from __future__ import annotations

import hashlib

from daytally.llm import merkle

SCHEMA = "doc_id long, text string, source string, path string"
FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    i, text, source, _ = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text)))


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def plain_root(rows) -> tuple[str, dict]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(leaf(row))
    tops = {name: top(groups[name]) for name in sorted(groups, key=lambda n: (n is not None, (n or "").encode()))}
    return top(list(tops.values())), tops


def test_trees_of_many_sizes(spark, monkeypatch):
    """Groups of one leaf, of whole and broken runs, and of several rounds of blocks."""
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    sizes = {None: 2, "": 1, "a": 9, "b": 10, "c": 28, "é": 100, "z": 3}
    rows = [(1000 * k + i, f"text {i} ü\n", name, "x") for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    # Repeated rows, one without an id, and one without a text.
    rows += [(5000, "same", "a", None), (5000, "same", "a", None), (None, "no id", "a", None), (5001, None, "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    listed = merkle.manifest(spark, docs, "doc_id", "source", FIELDS)
    changed = {1, 3003, 5001}
    copy = spark.createDataFrame([(i, "changed" if i in changed else t, s, p) for i, t, s, p in rows if i != 4007], SCHEMA)
    got = merkle.verify(listed, copy, "doc_id", FIELDS).collect()
    root, tops = plain_root(rows)
    assert len(got) == len(rows)
    assert {r.root for r in got} == {root}
    assert {(r.doc_id, r.leaf, r.subroot) for r in got} == {(row[0], leaf(row), tops[row[2]]) for row in rows}
    assert {r.doc_id for r in got if not r.verified} == changed | {4007}
    assert [r.folded_root for r in got if r.doc_id == 4007] == [None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verify(merkle.manifest(spark, docs, "doc_id", "source", FIELDS), docs, "doc_id", FIELDS).isEmpty()
