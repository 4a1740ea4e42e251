"""The dataset manifest against trees built by hand."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root of a tree, and each leaf's siblings, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            low = i - i % fanout
            proof += [n for k, n in enumerate(nodes[low:low + fanout], low) if k != i]
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_roots_and_proofs_equal_trees_built_by_hand(spark, fanout):
    sizes = {None: 1, "": 2, "de": 9, "en": 75, "fr": 64, "ß": 8, "zz": 1}
    rows = [(i, lang, f"Text {i}" if i % 5 else None) for lang, n in sizes.items() for i in range(1000 * len(lang or "x"), 1000 * len(lang or "x") + n)]
    rows = [(i * 10 + k % 7, lang, text) for k, (i, lang, text) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    leaves = df.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("text")))
    built = manifest.build_manifest(leaves, "lang", "id", fanout=fanout)
    got = built.withColumns({"folded": manifest.fold(F.col("leaf"), F.col("path")), "proof": manifest.proof_digest(F.col("path")),
                             "wrong": manifest.fold(F.sha2(F.lit("other"), 256), F.col("path"))}).collect()

    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((i, leaf_of(i, t)) for i, own, t in rows if own == lang) for lang in order}
    climbed = {lang: climb([x for _, x in trees[lang]], fanout) for lang in order}
    root, above = climb([climbed[lang][0] for lang in order], fanout)
    want = {(lang, i): (x, climbed[lang][0], h(*climbed[lang][1][k], *above[order.index(lang)]))
            for lang in order for k, (i, x) in enumerate(trees[lang])}
    assert {(r.lang, r.id): (r.leaf, r.subroot, r.proof) for r in got} == want
    assert len(got) == len(rows) and all(r.root == r.folded == root != r.wrong for r in got)


def test_odd_tables(spark, docs, no_docs):
    leaves = lambda df: df.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    assert manifest.build_manifest(leaves(no_docs), "word", "doc_id").count() == 0
    only = manifest.build_manifest(leaves(docs.where("doc_id = 3")), "word", "doc_id").first()
    assert only.root == only.subroot == only.leaf and only.path == [] and only.word == "x"
    # Repeated rows and null keys are leaves like any other, whatever order they arrive in.
    twice = leaves(docs.unionByName(docs).withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id"))))
    a, b = (manifest.build_manifest(twice.repartition(n), "word", "doc_id") for n in (2, 5))
    assert a.count() == 2 * docs.count() and a.first().root == b.first().root
    with pytest.raises(ValueError, match="path"):
        manifest.build_manifest(leaves(docs).withColumn("path", F.lit(1)), "word", "doc_id")


def test_altered_documents_fail_their_proof(spark, tmp_path):
    # Made up for the test: every fifth text has no capitals, so lower case doesn't alter it.
    texts = {i: None if i == 7 else ("Some Text " if i % 5 else "small ") * (i % 4) for i in range(60)}
    rows = [(i, t, None if i % 9 == 0 else "en" if i % 2 else "fr", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.documents_manifest(spark, str(tmp_path)).collect()
    assert len(got) == 60
    for r in got:
        lowered = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and (texts[r.doc_id] or "") != (texts[r.doc_id] or "").lower()
        assert r.verified == (not lowered) == (r.folded_root == r.root)
