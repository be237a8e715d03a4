"""Every stage of the corpus pipeline on odd rows. The texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

# Columns that the operators themselves add, besides those of documents.
CLASHING = "size long, target string, copies int, source_size long, score string, shard string, slot string, fingerprint string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars int, {CLASHING}"
PROSE = "The ferry leaves the harbour at noon and crosses the bay in an hour when the wind is kind to it. "


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 2, 0) for i in range(8)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [("q1", "what is the name of the tower that stands on the northern hill above town"), ("q2", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_takes_odd_rows(spark, tables, name, stage):
    texts = [PROSE * 3, None, "", PROSE * 3, PROSE * 3 + "again", "word " * 30_000, "  ", *[f"{PROSE} {i} {i * i}" for i in range(9)]]
    rows = [(i, t, None, [None, "a", "b"][i % 3], None, i, f"t{i}", i, i, f"s{i}", "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[0], (None, *rows[4][1:])]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = stage(spark, docs, tables)
    assert set(docs.columns) <= set(got.columns)
    kept = got.collect()
    assert kept
    # What is left is whole: all columns as they were, but for those that the last stage says it replaces.
    same = [c for c in docs.columns if name != "shards" or c not in ("size", "shard", "slot")]
    given = {tuple(r) for r in docs.select(same).collect()}
    assert {tuple(r[c] for c in same) for r in kept} <= given
    assert stage(spark, docs.limit(0), tables).isEmpty()
