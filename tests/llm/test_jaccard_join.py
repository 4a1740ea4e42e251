"""The similarity join against comparing all pairs of small documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tablesmith.llm import jaccard_join
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(text: str, edits: int, rnd: random.Random) -> str:
    words = text.split(" ")
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at:at + rnd.choice([0, 1])] = [rnd.choice(["neu", "alt"])] * rnd.choice([0, 1, 2])
    return " ".join(words)


@pytest.mark.parametrize("words, percent", [(5, 80), (3, 85), (2, 50)])
def test_groups_equal_comparing_all_pairs(spark, odd_texts, words, percent):
    rnd = random.Random(words)
    texts = {i + 1000: t for i, t in odd_texts.items()}
    passage = prose(5, 60)
    for k in range(4):  # chains and stars of near copies around the threshold, some with a passage that many texts share
        middle = prose(k, 40 * (k + 1)) + (" " + passage if k % 2 else "")
        for _ in range(40):
            texts[len(texts) + rnd.randrange(10) * 10_000] = middle if rnd.random() < 0.2 else edited(middle, rnd.randrange(1, 6 * (k + 1)), rnd)
        texts |= {500 + 10 * k + j: prose(300 + 10 * k + j, 30) + " " + passage for j in range(5)}
    df = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, n long").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(df, words=words, percent=percent).collect()}
    assert got == expected(texts, words, percent)


def test_odd_tables(spark, no_docs):
    assert jaccard_join.similar_texts(no_docs).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "A b  c\td e f"), (3, "")]
    got = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 2, 1), (1, 2, 1), (None, 2, None), (None, 0, None), (2, 2, 1), (3, 0, 3)]))


def test_blocks_end_where_no_set_reaches_on():
    lists = [np.array(x) for x in zip((9, 11, 100, 0), (9, 12, 110, 0), (9, 13, 200, 0), (9, 14, 240, 0), (8, 11, 100, 0), (8, 12, 110, 25))]
    lists[0] = lists[0].astype(np.uint64)
    centre, node = jaccard_join.centres_of_blocks(*lists, 80)
    assert list(zip(centre.tolist(), node.tolist())) == [(11, 12), (13, 14)]


def first_parts(shingles: np.ndarray, percent: int) -> set:
    limits = jaccard_join._size_limits(percent)
    return {p for parts, sizes, first in jaccard_join.parts_of(np.unique(shingles), percent, limits)
            for p in parts[np.lexsort((parts, -sizes))[:first]].tolist()}


def test_linked_sets_share_a_first_part():
    dice = np.random.default_rng(1)
    for percent in (50, 80, 85, 99):
        for size in [*range(1, 70), 89, 90, 134, 135, 700, 5000]:
            a = dice.integers(1 << 63, size=size, dtype=np.uint64) * np.uint64(2)
            gone = dice.integers(0, size * (100 - percent) // 100 + 1)
            new = (100 * (size - gone) - percent * size) // percent
            b = np.append(a[gone:], dice.integers(1 << 63, size=new, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
            assert first_parts(a, percent) & first_parts(b, percent)


def test_sets_of_common_shingles_hardly_meet():
    # Every shingle is in about eight sets by chance, as in large inputs.
    dice = np.random.default_rng(2)
    pool = dice.integers(1 << 63, size=20_000, dtype=np.uint64) * np.uint64(2)
    firsts = [first_parts(dice.choice(pool, 400, replace=False), 80) for _ in range(400)]
    assert sum(map(len, firsts)) - len(set().union(*firsts)) < 400
