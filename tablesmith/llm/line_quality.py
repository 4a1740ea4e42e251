"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad.  A line's features describe its own characters
and words and those of the lines before and after it; a transition weight for every pair of
labels ties neighbours together.  Forward and backward passes give each line's probability
of being bad, and the share of a text's length that is bad becomes its quality score.

Labels exist for whole documents only.  All lines of a good document are good; which lines
of a bad document are bad is estimated in turns with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._shared import crc32_of_id, set_aside, ship_package, text_bytes, text_slices
from tablesmith.llm.near_duplicates import word_hashes
from tablesmith.tables import load

#: Most labelled documents the field is fitted on.
SAMPLE = 6_000
#: Turns of estimating the lines' labels and the weights; steps of gradient ascent in each.
TURNS, STEPS = 3, 150


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


_UPPER, _DIGIT = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789")
_SYMBOL, _MARK, _STOP = _class("#*$%&|<>{}[]\\/=_~^@+"), _class("!?"), _class(".,;:")
#: Shares at which a line is told apart from others.
_STEPS = np.array([0.02, 0.08, 0.2, 0.4])


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and each text's first line (one more at the end).

    An empty text has no line.
    """
    data, starts = text_bytes(texts)
    if not len(data):
        return np.zeros((0, 3 * _WIDTH + 1)), np.zeros(0), np.zeros(len(starts), dtype=np.int64)
    first_bytes = np.zeros(len(data), dtype=bool)
    first_bytes[starts[:-1][starts[:-1] < len(data)]] = True
    first_bytes[1:] |= data[:-1] == 0x0A
    at = np.flatnonzero(first_bytes)
    first = np.searchsorted(at, starts)
    length = np.diff(np.append(at, len(data)))

    hashes, _, word_at = word_hashes(data, starts)
    line_of = np.searchsorted(at, word_at, side="right") - 1
    words = np.bincount(line_of, minlength=len(at))
    again = np.zeros(len(hashes), dtype=bool)
    for back in range(1, 5):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (line_of[back:] == line_of[:-back])
    repeated = np.bincount(line_of[again], minlength=len(at))

    count = lambda table: np.add.reduceat(table[data], at, dtype=np.int64)
    shares = np.stack([count(_UPPER) / length, count(_DIGIT) / length, *(count(t) / np.maximum(words, 1) for t in (_SYMBOL, _MARK, _STOP)),
                       repeated / np.maximum(words, 1)], axis=1)
    own = np.concatenate([np.minimum(shares, 2), (shares[:, :, None] > _STEPS).reshape(len(at), -1),
                          np.log1p(words)[:, None] / 5, np.minimum(length / np.maximum(words, 1), 40)[:, None] / 20], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    inside = first[:-1][first[:-1] < len(at)]
    before[inside] = 0
    after[inside[inside > 0] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(at), 1))], axis=1), length, first


_WIDTH = 6 + 6 * len(_STEPS) + 2


def marginals(odds: np.ndarray, first: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    ``odds``: each line's own log-odds of being bad.  ``ties[a, b]``: the weight of label b
    after label a.  Returns each line's probability of being bad, the probabilities of the
    label pairs of neighbouring lines, and the index of each pair's first line.
    """
    lengths = np.diff(first)
    longest = np.argsort(-lengths, kind="stable")
    begins, ordered = first[:-1][longest], lengths[longest]
    forward, backward = odds.copy(), np.zeros(len(odds))
    active = np.searchsorted(-ordered, -np.arange(1, ordered.max(initial=0)), side="left")  # texts with more lines than t
    add = np.logaddexp
    for t, n in enumerate(active):
        x = forward[begins[:n] + t]
        forward[begins[:n] + t + 1] += add(x + ties[1, 1], ties[0, 1]) - add(x + ties[1, 0], ties[0, 0])
    for t, n in reversed(list(enumerate(active))):
        x = odds[begins[:n] + t + 1] + backward[begins[:n] + t + 1]
        backward[begins[:n] + t] = add(x + ties[1, 1], ties[1, 0]) - add(x + ties[0, 1], ties[0, 0])
    left = np.ones(len(odds), dtype=bool)
    left[first[1:][lengths > 0] - 1] = False
    left = np.flatnonzero(left)
    right = odds[left + 1] + backward[left + 1]
    joint = np.stack([np.full(len(left), ties[0, 0]), right + ties[0, 1], forward[left] + ties[1, 0], forward[left] + right + ties[1, 1]], axis=1)
    joint = np.exp(joint - joint.max(axis=1, keepdims=True, initial=-np.inf))
    return _logistic(forward + backward), joint / joint.sum(axis=1, keepdims=True), left


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class LineField:
    """Fitted weights: of the features, of label pairs, and of the bad share in a document's score."""

    weights: np.ndarray
    ties: np.ndarray
    share: np.ndarray

    def bad_lines(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return marginals(features @ self.weights, first, self.ties)[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good; a text without characters has 0."""
        features, length, first = line_features(texts)
        return self.from_lines(self.bad_lines(features, first), length, first)

    def from_lines(self, bad: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        share = _bad_share(bad, length, first)
        return np.where(np.diff(first) > 0, _logistic(_share_features(share) @ self.share), 0.0)


def _bad_share(bad: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(length)])
    weighted = np.concatenate([[0], np.cumsum(bad * length)])
    return np.diff(weighted[first]) / np.maximum(np.diff(total[first]), 1)


def _share_features(share: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(share)), np.sqrt(np.clip(share, 0, 1)), share], axis=1)


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size of its own for each weight (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return x


def fit_field(texts: pa.Array, good: np.ndarray) -> LineField:
    """Fit the field to labelled texts (``good``: 1 or 0)."""
    features, length, first = line_features(texts)
    of = np.repeat(np.arange(len(good)), np.diff(first))
    suspect = good[of] == 0
    label = suspect.astype(float)
    n, d = max(len(label), 1), features.shape[1]

    def gradient(x: np.ndarray) -> np.ndarray:
        p, pairs, left = marginals(features @ x[:d], first, x[d:].reshape(2, 2))
        seen = np.stack([(1 - label[left]) * (1 - label[left + 1]), (1 - label[left]) * label[left + 1],
                         label[left] * (1 - label[left + 1]), label[left] * label[left + 1]], axis=1)
        return np.concatenate([features.T @ (label - p), (seen - pairs).sum(axis=0)]) / n - 1e-4 * x

    x = np.zeros(d + 4)
    for _ in range(TURNS):
        x = _ascend(gradient, x, STEPS, 0.05)
        # Of a bad text, the lines that look bad stay so, and its worst line in any case.
        p = marginals(features @ x[:d], first, x[d:].reshape(2, 2))[0]
        worst = np.zeros(len(good))
        np.maximum.at(worst, of, p)
        label = (suspect & ((p > 0.5) | (p >= worst[of]))).astype(float)
    share = _share_features(_bad_share(p, length, first))
    used = np.diff(first) > 0
    step = lambda w: share[used].T @ (good[used] - _logistic(share[used] @ w)) / max(used.sum(), 1) - 1e-5 * w
    return LineField(x[:d], x[d:].reshape(2, 2), _ascend(step, np.array([2.0, -4.0, -4.0]), 1500, 0.05))


def fit_documents(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> LineField:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``usable`` restricts the labels that may be learned from.  Null labels are ignored;
    of repeated labels for an id, the lowest counts.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
    chosen = chosen if usable is None else chosen.where(usable)
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()
    return fit_field(pa.array([r.text for r in rows], pa.large_string()), np.array([float(r.quality) for r in rows]))


def score_documents(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to documents; a null or empty text has 0.

    An own column ``score`` becomes ``score_before``.
    """
    ship_package(docs.sparkSession)
    docs, names = set_aside(docs, "score")
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    at = docs.columns.index(names.get(text, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, at):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(field.scores(part.column(at)))], names=[*part.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a third of them, by a checksum of the id, lends no labels and shows how well it works."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(crc32_of_id("doc_id") % 3 == 1, F.lit(False))
    field = fit_documents(docs, load(spark, folder, "labels"), ~held_out)
    return score_documents(docs, field).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
