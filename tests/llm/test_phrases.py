"""Phrases against counting every phrase in plain Python."""

from __future__ import annotations

import collections
import random
import re

import pytest

from tablesmith.llm import phrases

PIECES = re.compile("[.,;:!?\x0a-\x0d]")
WORD = re.compile("[^\x20\x09]+")


def expected(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in PIECES.split((text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = WORD.findall(piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    chosen = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = collections.Counter()
    for (lang, *words), a in chosen.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, *words[i:i + k]] = max(inside[lang, *words[i:i + k]], a)
    out = collections.defaultdict(list)
    for (lang, *words), a in chosen.items():
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if 100 * inside[lang, *words] < 50 * a:
            out[lang].append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, totals[lang], -s) for lang, found in out.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_counting_all(spark, longest):
    rnd = random.Random(longest)
    words = ["a", "B", "b", "New", "york", "Times", "é", "É", "ß中", "x\x1cy", "na"]
    join = lambda: rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "! ?"])
    rows = [(rnd.choice(["en", "de", None, "und"]), "".join(rnd.choice(words) + join() for _ in range(rnd.randrange(60)))) for _ in range(150)]
    rows += [("en", "new york times " * 30), ("en", None), ("fr", None), ("fr", ""), ("fr", " . "), ("es", "na " * 25), ("und", "one")] + rows[:5]
    df = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n long").repartition(4)
    got = sorted(map(tuple, phrases.collocations(df, longest=longest, top=40).collect()))
    assert got == expected(rows, 10, longest, 40)


def test_no_documents(no_docs):
    assert phrases.collocations(no_docs, lang="word").count() == 0
