"""The corpus pipeline's last stage gives the training sequences themselves."""

from __future__ import annotations

import zlib

import corpus_pipeline


def test_packed_sequences_hold_their_tokens(spark, docs):
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert pieces and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
