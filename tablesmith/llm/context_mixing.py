"""Score texts by a language model that mixes hashed-context bit predictors.

A text is a sequence of lower-cased words and an end.  Every word that training texts hold
more than once has a code: first its class, which tells how frequent it is, then its number in
the class, so frequent words have short codes.  Other words have class 0 and are spelled
byte by byte.  Codes and bytes are read bit by bit.

Several predictors, each with a hashed table of bit counts, guess every bit from the bits of
this code so far and from what stands before it: nothing, the last common word, the word
before, and the last two words; for bytes, the bytes before them.  Their guesses are added up
in the logistic domain with weights that a gate (the place in the code) selects, and the sum is
refined by a table of how often such guesses came true.  Counts, weights and refinements are
learned from all training texts.  The chances of all words that can follow add up to at most one.

Texts are read in slices.  Each keeps a list of its distinct words and its texts as numbers in
that list, so only the lists are counted and matched across slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._packed import bucket_count, dealt, gathered
from tablesmith.llm._shared import crc32_of_id, saved, ship_package, text_bytes, text_slices
from tablesmith.llm.near_duplicates import _LOWER, _ODD, _SPACE, _mix, word_hashes
from tablesmith.tables import load

#: Predictors, and the size of each one's table.
ORDERS, SLOTS = 4, 1 << 20
#: Bytes of text in a slice, about, and words the model looks at together.
SLICE, TOGETHER = 12_000_000, 1 << 13
#: Bits of a word's class; a class holds the words with counts from one power of two to the next.
CLASS_BITS = 5
#: A common word makes up at least this share of all words, as a power of two.
COMMON = 8
END = b"\n"
_WORD_GATES, _GATES, _BUCKETS, _LIMIT = 24, 24 + 8, 24, 8.0


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers: first all lowest bytes, then all second ones, and so on, as the high ones are mostly 0."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, decompressed_size=n * width, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _packed_words(words: list[bytes]) -> bytes:
    return _packed(np.frombuffer(b" ".join(words), dtype=np.uint8))


def _row(schema: pa.Schema, **values) -> dict:
    return {field.name: pa.array([values.get(field.name)], field.type) for field in schema}


_SLICE = pa.schema([("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("tokens", pa.binary()),
                    ("letters", pa.binary()), ("n_letters", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_SLICE_SQL = "doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, letters binary, n_letters long, keys binary, counts binary"


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (doc_id, text, held_out) batches into one row for each slice of texts.

    ``tokens``: all texts as indexes into the slice's distinct words, each with an end; ``sizes``: tokens
    of each text; ``letters``: the distinct words, joined by spaces; ``keys``: their hashes; ``counts``:
    how often the slice's training texts hold each.
    """
    for part in text_slices(batches, 1, SLICE):
        data, starts = text_bytes(part.column(1))
        hashes, first, at = word_hashes(data, starts)
        held_out = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
        keys, where, index = np.unique(hashes, return_index=True, return_inverse=True)
        frequent = np.argsort(-np.bincount(index, minlength=len(keys)), kind="stable")  # frequent words get small numbers
        keys, where, index = keys[frequent], where[frequent], np.argsort(frequent, kind="stable")[index]
        sizes = np.diff(first)
        counts = np.bincount(index[np.repeat(~held_out, sizes)], minlength=len(where))
        stops = np.union1d(np.flatnonzero(_SPACE[data]), starts)
        ends = stops[np.searchsorted(stops, at[where], side="right")]
        lowered = _LOWER[data].tobytes()
        words = [lowered[a:b] for a, b in zip(at[where].tolist(), ends.tolist())] + [END]
        yield pa.RecordBatch.from_pydict(_row(
            _SLICE, doc_ids=part.column(0).to_numpy(zero_copy_only=False) if not part.column(0).null_count else part.column(0).to_pylist(),
            held_out=held_out, sizes=sizes + 1, tokens=_packed(np.insert(index, first[1:], len(where)).astype(np.uint32)),
            letters=_packed_words(words), n_letters=sum(map(len, words)) + len(words) - 1,
            keys=np.append(keys, np.uint64(0)).tobytes(), counts=np.append(counts, (~held_out).sum()).astype(np.uint32).tobytes()), schema=_SLICE)


def _classes(counts: np.ndarray) -> np.ndarray:
    """A word's class: 0 up to one occurrence, then one more with every doubling."""
    return np.minimum(np.frexp(np.maximum(counts, 1).astype(np.float64))[1] - 1, (1 << CLASS_BITS) - 1)


_NUMBERS = pa.schema([("slice", pa.int64()), ("at", pa.binary()), ("n", pa.binary()), ("number", pa.binary()),
                      ("total", pa.int64()), ("distinct", pa.int64()), ("widths", pa.list_(pa.int64()))])
_NUMBERS_SQL = "slice long, at binary, n binary, number binary, total long, distinct long, widths array<long>"


def number_words(slices: DataFrame, buckets: int) -> DataFrame:
    """Count every word over all slices and number the words of each class.

    Returns a row for each slice and bucket of words with the places of its words in the slice's list,
    their counts and numbers.  One row of a bucket also has its sums and how many bits each class's numbers take.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], dtype=np.uint64)
                out = dealt(keys, buckets, keys=keys, counts=np.frombuffer(row["counts"], dtype=np.uint32), at=np.arange(len(keys), dtype=np.uint32))
                yield out.append_column("slice", pa.array(np.full(out.num_rows, row["slice"])))

    def count(group: pa.Table) -> pa.Table:
        _, index = np.unique(gathered(group, "keys", np.uint64), return_inverse=True)
        n = np.bincount(index, weights=gathered(group, "counts", np.uint32)).astype(np.int64)
        kind = _classes(n)
        order = np.argsort(kind, kind="stable")
        number = np.empty(len(n), dtype=np.int64)
        number[order] = np.arange(len(n)) - np.searchsorted(kind[order], kind[order])
        number = number * buckets + group.column("bucket")[0].as_py()
        largest = np.zeros(1 << CLASS_BITS, dtype=np.int64)
        np.maximum.at(largest, kind, number)
        edges = np.cumsum([0, *(len(v.as_py()) // 4 for v in group.column("at"))])
        parts = [index[a:b] for a, b in zip(edges, edges[1:])]
        nothing = [None] * (len(parts) - 1)
        return pa.table({"slice": group.column("slice"), "at": group.column("at"), "n": [n[p].tobytes() for p in parts],
                         "number": [number[p].tobytes() for p in parts], "total": [int(n.sum()), *nothing], "distinct": [int((n > 0).sum()), *nothing],
                         "widths": [[int(v).bit_length() for v in largest], *nothing]}, schema=_NUMBERS)

    return slices.select("slice", "keys", "counts").mapInArrow(deal, "bucket int, keys binary, counts binary, at binary, slice long") \
        .groupBy("bucket").applyInArrow(count, _NUMBERS_SQL)


@dataclass
class Code:
    """How words are coded: tokens of all training texts, distinct ones, and how many bits each class's numbers take."""

    total: int
    distinct: int
    widths: np.ndarray

    @classmethod
    def of(cls, numbers: DataFrame) -> Code:
        sums = numbers.agg(F.sum("total").alias("n"), F.sum("distinct").alias("v")).first()
        widths = np.zeros(1 << CLASS_BITS, dtype=np.int64)
        for r in numbers.select(F.posexplode("widths").alias("class", "width")).groupBy("class").agg(F.max("width").alias("width")).collect():
            widths[r["class"]] = r.width
        widths[0] = 0  # spelled instead
        return cls(sums.n or 0, sums.v or 0, widths)


class Symbols:
    """Values in a prefix code, each with its hashed contexts, to be read bit by bit."""

    def __init__(self, values: np.ndarray, widths: np.ndarray, contexts: list[np.ndarray], gate: int, gates: int):
        self.order = np.argsort(-widths, kind="stable")  # those with bits left always come first
        self.values, self.widths = values[self.order], widths[self.order]
        self.contexts = [context[self.order] for context in contexts]
        self.gate, self.gates = gate, gates

    def bits(self) -> Iterator[tuple[np.ndarray, int, list[np.ndarray]]]:
        """For each place in the code: the bits of all values that reach so far, the gate, and the slots."""
        for i in range(int(self.widths[0]) if len(self.widths) else 0):
            m = int(np.searchsorted(-self.widths, -i))
            upto = self.values[:m] >> (self.widths[:m] - 1 - i)
            node = ((upto >> 1) + (1 << i)).astype(np.uint32) * np.uint32(0x85EBCA6B)
            slots = [((context[:m] ^ node) * np.uint32(0xC2B2AE35) >> np.uint32(12)).astype(np.intp) for context in self.contexts]
            yield upto & 1, self.gate + min(i, self.gates - 1), slots

    def in_order(self, values: np.ndarray) -> np.ndarray:
        out = np.empty_like(values)
        out[self.order] = values
        return out


def _hashed(*parts: np.ndarray | int) -> np.ndarray:
    """A 32-bit hash of several numbers at every place."""
    mixed = np.zeros(1, dtype=np.uint64)
    for part in parts:
        mixed = _mix(mixed * np.uint64(_ODD) + np.asarray(part).astype(np.uint64))
    return (mixed >> np.uint64(32)).astype(np.uint32)


def word_contexts(n: np.ndarray, name: np.ndarray, place: np.ndarray, common: int) -> list[np.ndarray]:
    """What stands before running words, hashed; ``place`` tells how many words of its text stand before each."""
    at = np.arange(len(n))

    def before(back: int) -> np.ndarray:
        return np.where(place >= back, name[np.maximum(at - back, 0)], np.uint32(0))
    latest = np.maximum.accumulate(np.where(n >= common, at, -1)) if len(n) else at
    latest = np.concatenate([[-1], latest[:-1]])[:len(n)]
    latest = np.where(latest >= at - place, name[np.maximum(latest, 0)], np.uint32(0))
    return [np.zeros(len(n), dtype=np.uint32), _hashed(latest, 1), _hashed(before(1), 2), _hashed(before(1), before(2))]


def letter_symbols(words: list[bytes]) -> tuple[Symbols, np.ndarray]:
    """The bytes of spelled words, each with a space at its end, and where each word starts."""
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    data = np.frombuffer(b"".join(w + b" " for w in words), dtype=np.uint8).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    back = [np.where(place >= k, data[np.maximum(np.arange(len(data)) - k, 0)], 0) for k in (1, 2, 3, 4)]
    known = back[0] | back[1] << 8
    contexts = [_hashed(back[0], 3), _hashed(known, 4), _hashed(known | back[2] << 16, 5), _hashed(known | back[2] << 16 | back[3] << 24, 6)]
    return Symbols(data, np.full(len(data), 8), contexts, _WORD_GATES, 8), starts


@dataclass
class Texts:
    """The texts of one slice: every token's count and number, and the words that are spelled."""

    doc_ids: list
    held_out: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    n: np.ndarray
    number: np.ndarray
    spelled: list[bytes]

    @classmethod
    def of(cls, row: dict) -> Texts:
        sizes, words = np.array(row["sizes"], dtype=np.int64), row["n_words"]
        spelled = _unpacked(row["letters"], row["n_letters"], np.uint8).tobytes().split(b" ") if row["n_letters"] else []
        return cls(row["doc_ids"], np.array(row["held_out"], dtype=bool), sizes, _unpacked(row["tokens"], int(sizes.sum()), np.uint32),
                   _unpacked(row["n"], words, np.int64), _unpacked(row["number"], words, np.int64), spelled)

    def groups(self, code: Code, training: bool = False) -> Iterator[tuple[slice, Symbols, np.ndarray, Symbols, np.ndarray]]:
        """Some running words at a time: their places, their codes, which of them are spelled, the letters, and where each spelled word starts."""
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        tokens = self.tokens
        if training:
            keep = np.repeat(~self.held_out, self.sizes)
            tokens, place = tokens[keep], place[keep]
        kind = _classes(self.n)
        width = code.widths[kind]
        value = kind.astype(np.int64) << width | np.where(kind > 0, self.number, 0)
        name = _hashed(value, width)
        contexts = word_contexts(self.n[tokens], name[tokens], place, max(code.total >> COMMON, 2))
        which = np.cumsum(kind == 0) - 1
        for start in range(0, len(tokens), TOGETHER):
            here = slice(start, start + TOGETHER)
            own = tokens[here]
            rare = np.flatnonzero(kind[own] == 0)
            letters, starts = letter_symbols([self.spelled[i] for i in which[own[rare]].tolist()])
            yield here, Symbols(value[own], width[own] + CLASS_BITS, [c[here] for c in contexts], 0, _WORD_GATES), rare, letters, starts


def count_bits(texts: Texts, code: Code, counts: np.ndarray) -> None:
    """Count the bits of the training texts into ``counts[order, slot * 2 + bit]``."""
    one = np.ones((), dtype=counts.dtype)
    for _, words, _, letters, _ in texts.groups(code, training=True):
        for symbols in (words, letters):
            for bit, _, slots in symbols.bits():
                for order, slot in zip(counts, slots):
                    np.add.at(order, slot * 2 + bit, one)


def _log(count: np.ndarray) -> np.ndarray:
    return np.log(count.astype(np.float32) + np.float32(0.3))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Every slot's guess: the log-odds of a set bit after counts of clear and set ones."""
    return _log(counts[:, 1::2]) - _log(counts[:, ::2])


def log_odds_of_others(counts: np.ndarray) -> np.ndarray:
    """The guesses for a training text's own bits, without the bit itself, by slot and bit."""
    clear, ones = counts[:, ::2], counts[:, 1::2]
    out = np.empty(counts.shape, dtype=np.float32)
    out[:, ::2] = _log(ones) - _log(np.maximum(clear, 1) - 1)
    out[:, 1::2] = _log(np.maximum(ones, 1) - 1) - _log(clear)
    return out


def _chance(mixed: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-mixed))


@dataclass
class Mixer:
    """Gated weights of the predictors, and how often guesses of each strength came true."""

    weights: np.ndarray
    came_true: np.ndarray
    step: int = 0

    @classmethod
    def new(cls) -> Mixer:
        chance = _chance((np.arange(_BUCKETS) + 0.5) / _BUCKETS * 2 * _LIMIT - _LIMIT)
        return cls(np.full((_GATES, ORDERS), 0.3), np.tile(np.stack([1 - chance, chance], axis=1) * 4, (_GATES, 1, 1)))

    def mixed(self, guesses: list[np.ndarray], gate: int) -> np.ndarray:
        total = guesses[0] * np.float32(self.weights[gate, 0])
        for guess, weight in zip(guesses[1:], self.weights[gate, 1:]):
            total += guess * np.float32(weight)
        return np.clip(total, -_LIMIT, _LIMIT, out=total)

    @staticmethod
    def _bucket(mixed: np.ndarray) -> np.ndarray:
        return np.minimum(((mixed + _LIMIT) * (_BUCKETS / 2 / _LIMIT)).astype(np.intp), _BUCKETS - 1)

    def learn(self, texts: Texts, code: Code, others: np.ndarray) -> None:
        """Adapt to the training texts, one group of words after another."""
        for _, words, _, letters, _ in texts.groups(code, training=True):
            rate = 1.0 / (1 + self.step / 4) ** 0.5
            self.step += 1
            for symbols in (words, letters):
                for bit, gate, slots in symbols.bits():
                    guesses = [order.take(slot * 2 + bit) for order, slot in zip(others, slots)]
                    mixed = self.mixed(guesses, gate)
                    self.came_true[gate] += np.bincount(self._bucket(mixed) * 2 + bit, minlength=_BUCKETS * 2).reshape(-1, 2)
                    error = bit.astype(np.float32) - _chance(mixed)
                    size = sum(float(guess @ guess) for guess in guesses) / 4 + 1
                    self.weights[gate] += rate * np.array([float(guess @ error) for guess in guesses]) / size

    def _log10(self, symbols: Symbols, guesses: np.ndarray) -> np.ndarray:
        """The log10 probability of every symbol."""
        total = np.ones(len(symbols.values))
        for bit, gate, slots in symbols.bits():
            mixed = self.mixed([order.take(slot) for order, slot in zip(guesses, slots)], gate)
            came_true = self.came_true[gate, :, 1] / self.came_true[gate].sum(axis=-1)
            p = (_chance(mixed) + came_true[self._bucket(mixed)]) / 2
            total[:len(bit)] *= np.where(bit == 1, p, 1 - p)
        return symbols.in_order(np.log10(total))

    def log10_words(self, texts: Texts, code: Code, guesses: np.ndarray) -> np.ndarray:
        """The log10 probability of each word and end after what stands before it; ``guesses`` are the slots' log-odds."""
        out = np.zeros(len(texts.tokens))
        for here, words, rare, letters, starts in texts.groups(code):
            p = self._log10(words, guesses)
            if len(rare):
                p[rare] += np.add.reduceat(self._log10(letters, guesses), starts)
            out[here] = p
        return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _fit_tables(texts: DataFrame, code: Code) -> np.ndarray:
    """Sum up the bit counts of all training texts: every task counts its share, tables are added piece by piece."""
    pieces = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ORDERS, SLOTS * 2), dtype=np.uint32)
        for row in _rows(batches):
            count_bits(Texts.of(row), code, counts)
        for i, piece in enumerate(counts.reshape(pieces, -1)):
            if piece.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([_packed(piece)], pa.binary())], ["piece", "counts"])

    size = ORDERS * SLOTS * 2 // pieces

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for piece, data in zip(frame.piece, frame.counts):
                total[piece] = total.get(piece, 0.0) + _unpacked(data, size, np.uint32).astype(np.float64)
        for piece, values in total.items():
            yield pd.DataFrame({"piece": [piece], "counts": [_packed(values.astype(np.float32))]})

    rows = texts.mapInArrow(count, "piece long, counts binary") \
        .repartition(pieces // 4, "piece").mapInPandas(add, "piece long, counts binary").toLocalIterator()
    counts = np.zeros((pieces, size), dtype=np.float32)
    for r in rows:
        counts[r.piece] = _unpacked(bytes(r.counts), size, np.float32)
    return counts.reshape(ORDERS, -1)


def _fit_mixer(texts: DataFrame, code: Code, tables) -> Mixer:
    """Learn weights in every task over its share of the training texts, and average them."""
    kind = "n long, weights binary, came_true binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, others = Mixer.new(), None
        for row in _rows(batches):
            others = log_odds_of_others(tables.value) if others is None else others
            mixer.learn(Texts.of(row), code, others)
        if mixer.step:
            yield pa.RecordBatch.from_pydict({"n": [mixer.step], "weights": [mixer.weights.tobytes()], "came_true": [mixer.came_true.tobytes()]})

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, weights, came_true = 0, 0.0, 0.0
        for frame in frames:
            for r in frame.itertuples():
                n, weights = n + r.n, weights + r.n * np.frombuffer(r.weights)
                came_true = came_true + np.frombuffer(r.came_true)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [(weights / n).tobytes()], "came_true": [came_true.tobytes()]})

    rows = texts.mapInArrow(learn, kind).repartition(8).mapInPandas(combine, kind).collect()
    if not rows:
        return Mixer.new()
    weights = np.average([np.frombuffer(r.weights) for r in rows], axis=0, weights=[r.n for r in rows])
    return Mixer(weights.reshape(_GATES, ORDERS), sum(np.frombuffer(r.came_true) for r in rows).reshape(_GATES, _BUCKETS, 2))


_TEXTS = pa.schema([("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("tokens", pa.binary()),
                    ("n_words", pa.int64()), ("n", pa.binary()), ("number", pa.binary()), ("letters", pa.binary()), ("n_letters", pa.int64()),
                    ("n_known", pa.list_(pa.int64())), ("base", pa.list_(pa.float64())), ("n_bytes", pa.list_(pa.int64()))])
_TEXTS_SQL = "doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, n_words long, n binary, number binary, " \
             "letters binary, n_letters long, n_known array<long>, base array<double>, n_bytes array<long>"


def _numbered(slices: DataFrame, numbers: DataFrame, code: Code) -> DataFrame:
    """Give every slice the counts and numbers of its words, and score its texts by smoothed word counts."""
    def join(texts: pa.Table, words: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        spellings = _unpacked(row["letters"], row["n_letters"], np.uint8).tobytes().split(b" ")
        n, number = np.zeros((2, len(spellings)), dtype=np.int64)
        at = gathered(words, "at", np.uint32)
        n[at], number[at] = gathered(words, "n", np.int64), gathered(words, "number", np.int64)
        sizes = np.array(row["sizes"])
        tokens = _unpacked(row["tokens"], int(sizes.sum()), np.uint32)
        total = lambda values: np.add.reduceat(values[tokens], np.cumsum(sizes) - sizes)
        length = np.array([len(w) + 1 for w in spellings])
        length[-1] = 1  # the end
        spelled = [spellings[i] for i in np.flatnonzero(_classes(n) == 0).tolist()]
        return pa.table(_row(
            _TEXTS, doc_ids=row["doc_ids"], held_out=row["held_out"], sizes=row["sizes"], tokens=row["tokens"], n_words=len(n), n=_packed(n),
            number=_packed(number), letters=_packed_words(spelled), n_letters=sum(map(len, spelled)) + max(len(spelled) - 1, 0),
            n_known=total((n > 0).astype(np.int64)), base=total(np.log10((n + 1) / (code.total + code.distinct + 1))), n_bytes=total(length)), schema=_TEXTS)

    return slices.select("slice", "doc_ids", "held_out", "sizes", "tokens", "letters", "n_letters").groupBy("slice") \
        .cogroup(numbers.select("slice", "at", "n", "number").groupBy("slice")).applyInArrow(join, _TEXTS_SQL)


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from all texts that aren't held out, and score every text.

    Per row of ``docs``: ``doc_id, held_out, n_tokens`` (words and the end), ``n_known``
    (tokens that training texts hold), ``train_tokens`` (tokens of all training texts),
    ``base_score`` (log10 probability by smoothed word counts), ``score`` (the model's) and
    ``bits_per_byte`` (the model's bits for each byte of the words and the spaces after them).
    Null and empty texts have an end only.  Rows with a null ``held_out`` are learned from.
    If everything is held out, every bit is as likely as the other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    slices = saved(chosen.mapInArrow(sliced, _SLICE_SQL).withColumn("slice", F.monotonically_increasing_id()), "text-slices")
    numbers = saved(number_words(slices, bucket_count(docs, text) // 8 + 1), "word-numbers")
    code = Code.of(numbers)
    texts = saved(_numbered(slices, numbers, code), "numbered-texts")

    counts = _fit_tables(texts, code)
    shared_counts = spark.sparkContext.broadcast(counts)
    mixer = _fit_mixer(texts, code, shared_counts)
    shared_counts.destroy()
    guesses = spark.sparkContext.broadcast(log_odds(counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Texts.of(row)
            total = np.add.reduceat(mixer.log10_words(own, code, guesses.value), np.cumsum(own.sizes) - own.sizes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": own.held_out, "n_tokens": own.sizes, "n_known": row["n_known"],
                "train_tokens": np.full(len(total), code.total), "base_score": row["base"], "score": total,
                "bits_per_byte": -total * np.log2(10) / np.array(row["n_bytes"])})

    return texts.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
                                   "bits_per_byte double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a seventh of them, by a checksum of the id, isn't learned from."""
    return score_texts(load(spark, folder, "documents"), crc32_of_id("doc_id") % 7 == 2)
