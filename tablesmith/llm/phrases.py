"""Phrases: words that stand together far more often than chance would have them.

1. Every task indexes its share of the texts, slice by slice, with an FM-index over word ids:
   the words before all sorted suffixes.  Extending all intervals by the word before them
   gives the phrases of one word more, with their counts; as an interval also lies inside that
   of the phrase without its last word, both shorter phrases are known for each.
2. One pass over the texts for each length adds up the counts of phrases' hashes over all tasks.  A
   phrase can't be more frequent than its parts, so only those with frequent parts are counted.
   A last pass writes out the frequent phrases themselves.
3. The tasks' counts are added up, and phrases are cut in two and scored by how much more
   often the parts meet than their own counts suggest.

Suffixes are sorted by as many words as the longest phrase has: further words wouldn't change
any interval that is looked at.  Inside a slice, words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm._packed import bucket_count, dealt, gathered, marked, marks_of, summed
from tablesmith.llm._shared import saved, ship_package, text_bytes, text_slices
from tablesmith.llm.near_duplicates import word_hashes
from tablesmith.tables import load

#: Marks between pieces of text; no phrase goes across them.
PIECE_MARKS = b".,;:!?\n\x0b\x0c\r"
#: Text in one index, in bytes.
SLICE_BYTES = 1 << 23
#: Hashes that a task holds before it hands them on.
MOST_HELD = 1 << 22
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[list(PIECE_MARKS)] = True
_BLANKED = np.where(_IS_MARK, 0x20, np.arange(256)).astype(np.uint8)
_LOWER = bytes(range(256)).lower()
_FACTOR = 0x9E3779B97F4A7C15


class SliceIndex:
    """The FM-index of a slice of texts; ``depth`` is the length of the longest phrase."""

    def __init__(self, texts: pa.Array, groups: pa.Array, depth: int) -> None:
        self.data, self.starts = text_bytes(texts)
        hashes, first, self.at = word_hashes(_BLANKED[self.data], self.starts)
        names = groups.fill_null("und").dictionary_encode()
        salts = np.array([zlib.crc32(g.encode()) for g in names.dictionary.to_pylist()], dtype=np.uint64) * np.uint64(_FACTOR)
        self.groups, text_group = names.dictionary, names.indices.to_numpy()
        self.word_group = np.repeat(text_group, np.diff(first))
        hashes = hashes + salts[self.word_group]
        self.words, self.example, ids = np.unique(hashes, return_index=True, return_inverse=True)

        # A zero stands before every piece, and after the last one.
        piece = np.cumsum(_IS_MARK[self.data], dtype=np.int32)[self.at] + np.repeat(np.arange(len(texts)), np.diff(first))
        place = np.arange(len(ids)) + np.cumsum(np.diff(piece, prepend=-1) != 0)
        symbols = np.zeros((place[-1] if len(place) else 0) + 2, dtype=np.int64)
        symbols[place] = ids + 1
        self.symbols, self.suffixes = symbols, _sorted_suffixes(symbols, depth)
        self.shorter = np.argsort(symbols[self.suffixes - 1], kind="stable")

    def phrases(self, longest: int, keep: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The phrases of one word, two words and so on: the word ids of each phrase, and their counts.

        ``keep`` tells which phrases to give.  Longer ones are looked at only if both phrases that lack
        one of their end words are given.
        """
        first = self.symbols[self.suffixes]
        starts_anew = np.diff(first, prepend=-1) != 0
        interval, kept, wider = np.cumsum(starts_anew) - 1, None, None
        for length in range(1, longest + 1):
            begins = np.flatnonzero(np.diff(interval, prepend=-1))
            ids = self.symbols[(self.suffixes[begins, None] + np.arange(length)) % len(self.symbols)] - 1
            good = (ids >= 0).all(axis=1)
            if length > 1:
                good &= kept[wider[begins]] & kept[wider[self.shorter[begins]]]
            good[good] = keep(ids[good])
            yield ids[good], np.diff(begins, append=len(interval))[good]
            kept, wider = good, interval
            interval = np.cumsum(starts_anew | (np.diff(wider[self.shorter], prepend=-1) != 0)) - 1

    def hashes(self, ids: np.ndarray) -> np.ndarray:
        """A hash for each phrase, the same in every slice."""
        factors = np.array([pow(_FACTOR, 2 * k + 1, 1 << 64) for k in range(1, ids.shape[1] + 1)], dtype=np.uint64)
        return (self.words[ids] * factors).sum(axis=1, dtype=np.uint64)

    def frequent(self, marks: list[Broadcast]) -> Callable[[np.ndarray], np.ndarray]:
        """Tell frequent phrases by their marks: the first for words and pairs, one more for each further word."""
        def keep(ids: np.ndarray) -> np.ndarray:
            level = max(ids.shape[1] - 2, 0)
            return marked(marks[level].value, self.hashes(ids)) if level < len(marks) else np.ones(len(ids), dtype=bool)
        return keep

    def texts(self, ids: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """The groups and texts of phrases, lower-cased, with single spaces."""
        used, where = np.unique(ids, return_inverse=True)
        begins, low = self.at[self.example[used]], self.data.tobytes().translate(_LOWER)
        blank = (_BLANKED[self.data] == 0x20) | (self.data == 0x09)
        stops = np.union1d(np.flatnonzero(blank), self.starts[1:])
        ends = stops[np.searchsorted(stops, begins, side="right")]
        words = pa.array([low[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()).cast(pa.string())
        columns = [words.take(pa.array(c)) for c in where.reshape(ids.shape).T]
        return self.groups.take(pa.array(self.word_group[self.example[ids[:, 0]]])), pc.binary_join_element_wise(*columns, " ")


def _sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes start, sorted by their first ``depth`` symbols; the sequence counts as a ring."""
    rank = symbols
    for k in range(1, depth):
        key = rank << 32 | np.roll(symbols, -k)
        order = np.argsort(key)
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
    return order


def _hash_counts(batches: Iterator[pa.RecordBatch], length: int, marks: list[Broadcast], buckets: int) -> Iterator[pa.RecordBatch]:
    """The counts of all phrases of ``length`` words (with pairs, of words too), dealt to buckets by their hashes.

    The upper half of a hash chooses the bucket, the lower half is sent.
    """
    def handed_on() -> pa.RecordBatch:
        found, n = summed(np.concatenate(hashes), np.concatenate(counts))
        return dealt(found, buckets, low=found.astype(np.uint32), n=n)

    hashes, counts = [], []
    for part in text_slices(batches, 1, SLICE_BYTES):
        index = SliceIndex(part.column(1), part.column(0), length)
        for ids, n in index.phrases(length, index.frequent(marks)):
            if ids.shape[1] == length or length == 2:
                hashes.append(index.hashes(ids))
                counts.append(n.astype(np.uint32))
        if sum(map(len, hashes)) > MOST_HELD:
            yield handed_on()
            hashes, counts = [], []
    if hashes:
        yield handed_on()


def _frequent(bucket: pa.Table, least: int) -> pa.Table:
    """The hashes of one bucket that occur often enough."""
    low, counts = summed(gathered(bucket, "low", np.uint32), gathered(bucket, "n", np.uint32).astype(np.int64))
    return pa.table({"low": low[counts >= least].astype(np.int64)})


def _phrase_counts(batches: Iterator[pa.RecordBatch], longest: int, marks: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    """The counts of frequent phrases; the phrase of no words has the number of all words."""
    for part in text_slices(batches, 1, SLICE_BYTES):
        index = SliceIndex(part.column(1), part.column(0), longest)
        names = ["lang", "phrase", "n"]
        totals = np.bincount(index.word_group, minlength=len(index.groups))
        yield pa.RecordBatch.from_arrays([index.groups, pa.array([""] * len(totals)), pa.array(totals)], names)
        for ids, n in index.phrases(longest, index.frequent(marks)):
            yield pa.RecordBatch.from_arrays([*index.texts(ids), pa.array(n)], names)


def frequent_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text", longest: int = 3) -> DataFrame:
    """Count every phrase of up to ``longest`` words that occurs ``least`` times or more in its language: ``lang, phrase, n``.

    The phrase of no words has the number of all words.  Letters A to Z are lower-cased.  Null
    texts have no words; texts without a language count as ``und``.  Repeated rows count each
    time; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    buckets, marks = bucket_count(texts, "text"), []
    for length in range(2, longest + 1):
        counts = texts.mapInArrow(partial(_hash_counts, length=length, marks=list(marks), buckets=buckets), "bucket int, low binary, n binary")
        frequent = counts.groupBy("bucket").applyInArrow(lambda bucket: _frequent(bucket, least), "low long")
        marks.append(spark.sparkContext.broadcast(marks_of(frequent, F.col("low"))))
    found = texts.mapInArrow(partial(_phrase_counts, longest=longest, marks=marks), "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered_percent: int = 50, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences is cut where its parts, of ``l`` and ``r`` occurrences, explain it
    best; its score is a million times a * a / (l * r), rounded down.  A phrase is left out if a longer
    one has ``covered_percent`` of its occurrences or more.  Ties go to the more frequent phrase, then to the
    first by code points.
    """
    counts = saved(frequent_phrases(docs, least, lang, text, longest), "phrase-counts")
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    whole = phrases.where(F.size("words") > 1)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    size = F.size("words")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))) \
        .select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = cuts.withColumns({f"{c}_exact": e for c, e in exact.items()}) \
        .withColumn("score", F.expr("(a_exact * a_exact * 1000000) div (l_exact * r_exact)"))
    scored = score.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: part(at, n))))
    longer = whole.where(size > 2).select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(counts.where("phrase = ''").select("lang", "n"), "lang") \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of all documents."""
    return collocations(load(spark, folder, "documents"))
