"""The corpus operators against plain computations on small documents."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablesmith.llm import (byte_bpe, components, context_mixing, line_dedup, line_quality, near_duplicates, packing, quality_rules,
                            quotation_linking, sharding, vector_search)

SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_gives_the_ids_of_merging_by_rank(docs, no_docs, odd_texts, ranks_file):
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, ranks_file, keep=("doc_id",), offsets=True)
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, text in odd_texts.items():
        assert rows[i].ids == plain.encode_ordinary(text or "")
        _, starts = plain.decode_with_offsets(rows[i].ids) if text else ("", [])
        assert rows[i].offsets == starts
    back = {r.doc_id: r.text for r in byte_bpe.decode_ids(encoded, ranks_file, keep=("doc_id",)).collect()}
    assert back == {i: t or "" for i, t in odd_texts.items()}
    assert byte_bpe.round_trip_digests(no_docs, ranks_file).count() == 0


def test_shards_are_even_and_gapless(spark, no_docs):
    # A third of the rows share one key.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("key"), (F.col("id") % 50 + 1).alias("size"))
    got = sharding.assign_shards(rows, 8, "key", "size", "id").toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 100
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    empty = no_docs.select("doc_id", F.xxhash64("text").alias("key"), F.lit(1).alias("size"))
    assert sharding.assign_shards(empty, 4, "key", "size", "doc_id").count() == 0


def test_near_duplicates_match_comparing_all_pairs(docs, no_docs, odd_texts):
    sets = {}
    for i, t in odd_texts.items():
        w = WORD.findall(lower(t or ""))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, words=3, percent=85).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_sketches_estimate_similarity():
    a = near_duplicates._mix(np.arange(1, 2001, dtype=np.uint64))
    same = near_duplicates.sketch(a[:1600]) == near_duplicates.sketch(a[400:])
    assert abs(same.mean() - 0.6) < 0.15
    assert (near_duplicates.sketch(a[:1]) < np.iinfo(np.uint64).max).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)}


def test_line_quality_on_held_out_texts(spark, docs, no_docs, odd_texts):
    bad = {1000 + i: (odd_texts[i] or "").replace(" ", " ### ") for i in range(30)}
    rows = [(i, t) for i, t in odd_texts.items() if i < 30] + list(bad.items())
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    field = line_quality.fit_documents(texts, labels, F.col("doc_id") % 2 == 0)
    got = line_quality.score_documents(texts, field).where("doc_id % 2 = 1").collect()
    assert all((r.score >= 0.5) == (r.doc_id < 1000) for r in got)
    odd = {r.doc_id: r.score for r in line_quality.score_documents(docs, field).collect()}
    assert len(odd) == len(odd_texts) and odd[43] == odd[44] == 0 and all(0 <= s <= 1 for s in odd.values())
    assert line_quality.score_documents(no_docs, field).count() == 0


def test_language_model_counts_and_beats_them(docs, no_docs, odd_texts):
    words = {i: [*WORD.findall(lower(t or "")), "\n"] for i, t in odd_texts.items()}
    counts = collections.Counter(w for i, ws in words.items() if i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = context_mixing.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words[r.doc_id]), rel_tol=1e-9)
    held_out = [r for r in got if r.held_out]
    assert len(got) == len(odd_texts) and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert context_mixing.score_texts(no_docs, F.lit(False)).count() == 0


def test_chances_of_all_codes_add_up_to_one():
    rng = np.random.default_rng(5)
    mixer, guesses = context_mixing.Mixer.new(), rng.normal(0, 3, (context_mixing.ORDERS, context_mixing.SLOTS)).astype(np.float32)
    # Class c has numbers of c % 4 bits; the code begins with the class.
    kinds = np.arange(1 << context_mixing.CLASS_BITS)
    values = np.concatenate([(c << c % 4) + np.arange(1 << c % 4) for c in kinds])
    widths = np.repeat(context_mixing.CLASS_BITS + kinds % 4, 1 << kinds % 4)
    same = [np.full(len(values), 7, dtype=np.uint32)] * context_mixing.ORDERS
    assert math.isclose((10 ** mixer._log10(context_mixing.Symbols(values, widths, same, 0, 24), guesses)).sum(), 1, rel_tol=1e-4)


def test_words_are_guessed_from_the_words_before(spark):
    texts = ["Red apple", "green pear"] * 50 + ["red apple", "green apple", "red pear", "green pear"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in context_mixing.score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert got[100] > got[101] + 0.3 and got[103] > got[102] + 0.3


def test_shared_lines_stay_once(docs, no_docs, odd_texts):
    held = collections.defaultdict(set)
    for i, t in odd_texts.items():
        for line in (t or "").split("\n"):
            if len(line.strip(SPACES)) >= 40:
                held[lower(line.strip(SPACES))].add(i)
    last = {k: max(v) for k, v in held.items() if len(v) >= 5}
    assert last
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    for i, t in odd_texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if last.get(lower(x.strip(SPACES)), i) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped, got[i].word) == ("\n".join(kept), len(lines), len(lines) - len(kept), "x")
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 20)))] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 20), (150, [0.0] * 20)]
    vectors[7] = (7, vectors[8][1])
    got = vector_search.top_inner_products(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.where("query_id <> 150").collect()}
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors if i < 300]
    for q in (0, 50, 100):
        best = sorted(((-int(v @ whole[q][1]), i) for i, v in whole if i != q))[:5]
        assert [found[q, k] for k in range(1, 6)] == [(i, -s) for s, i in best]


def test_rules_find_the_bad_texts_and_counts_are_exact(spark, docs, no_docs, odd_texts):
    got = {r.doc_id: r for r in quality_rules.judge(docs, []).collect()}
    for i, t in odd_texts.items():
        w = WORD.findall(t or "")
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {p for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for p in range(k, k + 5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == \
            (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
    assert {i for i, r in got.items() if r.base_failed} == {43, 44, 45, 46, 47, 49, 50, 51}
    rng = np.random.default_rng(2)
    x, y = rng.random(900), rng.random(900)
    rules = quality_rules.learn_rules({"symbols_per_word": x, "upper_per_char": y}, (x > 0.7) & (y > 0.5))
    hit = np.any([quality_rules._covers(r, {"symbols_per_word": x, "upper_per_char": y}, np.ones(900, bool)) for r in rules], axis=0)
    assert (hit == ((x > 0.7) & (y > 0.5))).mean() > 0.98
    assert quality_rules.accepted(docs, []).count() == len(odd_texts) - 8 and quality_rules.accepted(no_docs, []).count() == 0


def test_quotes_lead_to_their_authors(spark):
    # The messages are made up for the test.
    rows = [(1, 0, "a", "Where is the key?\nI need it."), (1, 1, "b", "> Where is the key?\nOn the table."), (1, 2, "c", "Unrelated."),
            (1, 3, "a", "> > Where is the  KEY?\n> On the table.\nThanks!"), (1, 4, "b", "> never said\nHm."), (2, None, None, None), (None, 1, "a", "x")]
    got = {(r.conv_id, r.turn): r for r in quotation_linking.link_quotations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert [got[1, t].reply_to for t in range(5)] == [None, 0, None, 1, None]
    assert [got[1, t].text for t in range(5)] == ["Where is the key?\nI need it.", "On the table.", "Unrelated.", "Thanks!", "Hm."]
    assert [got[1, t].position for t in (0, 1, 3, 2, 4)] == [1, 2, 3, 4, 5] and len(got) == 7


def test_messages_that_share_a_turn_have_their_own_quotes(spark):
    # The messages are made up for the test.
    rows = [(1, 0, "a", "First."), (1, 1, "b", "Second."), (1, 2, "a", "> First.\nYes."), (1, 2, "a", "> First.\nYes."), (1, 2, "b", "> Second.\nNo."), (1, 2, "c", "Hm.")]
    got = quotation_linking.link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.text, r.n_quotes, r.n_linked, -1 if r.reply_to is None else r.reply_to) for r in got) == [
        ("First.", 0, 0, -1), ("Hm.", 0, 0, -1), ("No.", 1, 1, 1), ("Second.", 0, 0, -1), ("Yes.", 1, 1, 0), ("Yes.", 1, 1, 0)]


def test_packing_keeps_every_token_once(docs, no_docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).toPandas().sort_values(["doc_id", "start"])
    for i, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(odd_texts[i] or "", add_special_tokens=False).ids, packing.END_ID]
        assert (own.start == own.length.cumsum() - own.length).all()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    sequences = pieces.groupby("sequence_id").length
    assert pieces.doc_id.nunique() == len(odd_texts) and (pieces.offset == sequences.cumsum() - pieces.length).all()
    assert sequences.sum().max() <= 4096 and (sequences.sum() < 4096).sum() <= 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_differences_from_a_centre_find_all_links_of_strays():
    random = np.random.default_rng(5)
    centre = set(range(200))
    sets = []
    for i in range(60):
        lost = random.choice(200, random.integers(1, 40), replace=False) if i % 3 else range(i % 4 * 10, i % 4 * 10 + 25)
        sets.append(centre - set(map(int, lost)) | set(map(int, random.choice(range(200, 230), random.integers(0, 12), replace=False))))
    close = lambda a, b: 100 * len(a & b) >= 85 * len(a | b)
    members = pd.DataFrame({"node": range(60), "n": [len(s) for s in sets], "apart": [np.array(sorted(s ^ centre)) for s in sets]})
    strays = members[[not close(s, centre) for s in sets]]
    assert 10 < len(strays) < 60

    def groups(links):
        root = list(range(60))
        for a, b in links:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root

    found = near_duplicates.links_by_differences(strays, members, 85).values.tolist()
    assert all(close(sets[a], sets[b]) for a, b in found)
    assert groups(found) == groups([(a, b) for a in strays.node for b in range(60) if close(sets[a], sets[b])])
    assert near_duplicates.links_by_differences(strays[:0], members, 85).empty
