"""The chances of labels equal those from listing every labelling of short texts."""

from __future__ import annotations

import itertools

import numpy as np

from tablesmith.llm.line_quality import marginals


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(11)
    for _ in range(30):
        lengths = rng.integers(0, 6, size=5)
        first = np.concatenate([[0], np.cumsum(lengths)])
        odds, ties = rng.normal(0, 2, first[-1]), rng.normal(0, 1, (2, 2))
        bad, pairs, left = marginals(odds, first, ties)
        want_bad, want_pairs = np.zeros(len(odds)), {}
        for begin, n in zip(first, lengths):
            labellings = list(itertools.product((0, 1), repeat=int(n)))
            weight = np.array([np.exp(sum(odds[begin + i] for i in range(n) if y[i]) + sum(ties[a, b] for a, b in zip(y, y[1:]))) for y in labellings])
            chance = weight / weight.sum()
            for y, p in zip(labellings, chance):
                for i in range(n):
                    want_bad[begin + i] += p * y[i]
                    if i + 1 < n:
                        want_pairs.setdefault(begin + i, np.zeros(4))[2 * y[i] + y[i + 1]] += p
        assert np.allclose(bad, want_bad)
        assert left.tolist() == sorted(want_pairs)
        assert all(np.allclose(p, want_pairs[i]) for i, p in zip(left.tolist(), pairs))
