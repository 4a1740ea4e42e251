"""Columns that documents already have keep their values when an operator adds columns of the same names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesmith.llm import line_dedup, line_quality, quality_rules, sharding

TAKEN = ["n_words", "kept", "score", "n_lines", "n_dropped", "shard", "slot"]


@pytest.fixture(scope="module")
def labelled(docs, odd_texts):
    return docs.withColumns({name: F.col("doc_id") + 1000 for name in TAKEN})


@pytest.fixture(scope="module")
def field(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    return line_quality.fit_documents(docs, labels)


def check(result, names, suffix="_before"):
    rows = result.select("doc_id", *(name + suffix for name in names)).collect()
    assert rows and all(value == r[0] + 1000 for r in rows for value in r[1:])


def test_operators_set_own_columns_aside(labelled, field):
    check(quality_rules.judge(labelled, []), ["n_words", "kept"])
    check(line_quality.score_documents(labelled, field), ["score"])
    check(line_dedup.drop_shared_lines(labelled), ["n_lines", "n_dropped"])
    sized = labelled.withColumns({"size": F.lit(10).cast("long"), "key": F.xxhash64("text")})
    check(sharding.assign_shards(sized, 4, "key", "size", "doc_id"), ["shard", "slot"])


def test_filtering_stages_return_own_columns(labelled, field, monkeypatch):
    whole = labelled.withColumn("n_chars", F.char_length("text"))
    monkeypatch.setattr(corpus_pipeline, "fit_documents", lambda *_: field)
    monkeypatch.setattr(corpus_pipeline, "fit_rules", lambda *_: [])
    monkeypatch.setattr(corpus_pipeline, "load", lambda *_: whole)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(whole.sparkSession, whole, "")
        assert result.columns == whole.columns
        if stage is not corpus_pipeline.reject_by_lines:
            check(result, TAKEN, "")
        else:
            assert all(r.score == r.doc_id + 1000 for r in result.collect())
