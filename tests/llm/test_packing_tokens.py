"""Encoding word by word gives what encoding whole texts gives; similar texts meet, and are found by all their tokens."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tablesmith.llm.packing import SHARD_TOKENS, LexicalIndex, WordIds, key_ranges, nearby_key


def test_words_encoded_one_by_one_equal_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts of letters, marks and punctuation that normalisation could join or change.
    letters = "aAzZ90\x1c\x1f\x85'sStTdre.,_-<>=\u00a7\u00b2I\u0130\u0131\u00df\u03c3\u03a3\u0338\u0331\u0301\u0307\t\n  Hh\u0142\u4e2d"
    dice = random.Random(5)
    texts = ["", " ", "It's here.", *("".join(dice.choices(letters, k=dice.randint(0, 30))) for _ in range(20_000))]
    whole = [np.array(e.ids, dtype="<u2").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    words = WordIds(tokenizer)
    assert [words.encode(t) for t in texts] == whole
    # Every letter that words may consist of, by itself and between others.
    for letter in map(chr, range(0x41, 0x250)):
        for word in (letter, f"a{letter}b", f"{letter}{letter}", f"1{letter}23"):
            assert words.encode(word) == np.array(tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u2").tobytes()


def test_similar_texts_stay_close_in_inputs_of_any_size():
    assert [key_ranges(n) for n in (0, SHARD_TOKENS, 5000 * SHARD_TOKENS)] == [1, 1, 10_000]
    # Texts of two topics share their first token in the order of keys; the tokens after it keep the topics apart.
    dice = np.random.default_rng(3)
    order = sorted(range(3000), key=lambda i: nearby_key(np.array([i])))
    topics = [order[1:1500:2], order[2:1500:2]]
    keys = [(nearby_key(np.array([order[0], *dice.choice(topics[i % 2], 700, replace=False)])), i % 2) for i in range(200)]
    assert len({k >> 48 for k, _ in keys}) == 1
    side_by_side = [a[1] == b[1] for a, b in zip(sorted(keys), sorted(keys)[1:])]
    assert np.mean(side_by_side) > 0.9


def test_neighbours_are_ranked_by_all_terms():
    dice = np.random.default_rng(4)
    texts = [(dice.zipf(1.3, dice.integers(1, 900)) % 3000).astype("<u2") for _ in range(150)]
    counts = np.stack([np.bincount(t, minlength=3000) for t in texts])
    held_by, sizes = (counts > 0).sum(axis=0), counts.sum(axis=1)
    rarity = np.log(1 + (150 - held_by + 0.5) / (held_by + 0.5))
    weights = rarity * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * sizes / sizes.mean())[:, None])
    index, unused = LexicalIndex(texts), np.arange(150) % 7 > 0
    for i in range(150):
        scores = weights[:, counts[i] > 0].sum(axis=1)
        found = index.neighbours(i, unused)
        assert set(found) == set(np.flatnonzero((scores > 0) & unused))
        assert (np.diff(scores[found]) < 1e-9).all()
