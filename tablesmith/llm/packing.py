"""Pack documents into training sequences together with their lexical neighbours.

The documents are sharded so that texts with common words tend to meet: by the smallest hashes
among a text's tokens, in ranges of bounded size.  Every shard builds a BM25 inverted index
over its token ids.  The first unused document is the seed of a new sequence, and the index
returns its best unused neighbours, which fill the window one after another.  The last one
is cut to fit, and what is left of it stays available.  Only a shard's last sequence is
padded.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablesmith.llm._shared import saved, ship_package
from tablesmith.llm.byte_bpe import _SPACES, REMEMBERED, REMEMBERED_LENGTH, byte_characters
from tablesmith.llm.near_duplicates import _mix
from tablesmith.llm.sharding import range_partition
from tablesmith.tables import load

WINDOW, END_ID = 4096, 2
#: Most tokens in a shard, about.  Key ranges aim at half of it; only texts with the same key fill more.
SHARD_TOKENS = 2_000_000
#: BM25's two parameters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: A term that more than one in so many texts hold has its weights in a full row, which adds up faster than a list.
COMMON = 8
#: The tokenizer drops white space and never joins what stands on both sides of it, nor a letter or digit
#: with the ASCII punctuation after it.  These are the letters that stay one letter in lower case.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
WORDS = re.compile(f"[0-9{_LETTERS}]++(?![^!-/:-@\\[-`{{-~{_SPACES}])|[^{_SPACES}]+")
#: Words that normalisation only puts in lower case.  Before merging, the tokenizer cuts them into these parts.
_PLAIN, _PARTS = re.compile(f"[0-9{_LETTERS}]+"), re.compile(f"[0-9]|[{_LETTERS}]+")


class WordIds(dict):
    """The ids of words as unsigned 16-bit integers, worked out when a word is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._characters = byte_characters()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            data = array("H", [token.id for token in self._model.tokenize(word.lower())]).tobytes()
        elif _PLAIN.fullmatch(word):
            data = array("H", [token.id for part in _PARTS.findall(word) for token in self._model.tokenize(self._spelled(part))]).tobytes()
        else:
            data = array("H", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = data
        return data

    def _spelled(self, part: str) -> str:
        """One character for each byte, as the model has them."""
        return "".join(map(self._characters.__getitem__, part.lower().encode()))

    def encode(self, text: str) -> bytes:
        """A whole text's ids."""
        return b"".join(map(self.__getitem__, WORDS.findall(text)))


_loaded: dict[str, WordIds] = {}


def token_ids(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode texts: ``doc_id``, ``ids`` (little-endian unsigned 16-bit integers, END_ID last), ``n`` and ``nearby``.

    ``nearby`` holds the smallest hashes of the text's ids, so texts with common words are often close in its order.
    A null text is empty and has END_ID only.  Tokenizers with more than 65,536 ids are refused.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    if Tokenizer.from_str(content).get_vocab_size() > 1 << 16:
        raise ValueError(f"{tokenizer_file} has more than 65,536 ids")
    definition = docs.sparkSession.sparkContext.broadcast(content)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = str(zlib.crc32(definition.value.encode()))
        if key not in _loaded:
            _loaded[key] = WordIds(Tokenizer.from_str(definition.value))
        words, end = _loaded[key], END_ID.to_bytes(2, "little")
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [words.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x + end for x in ids], pa.binary()), pa.array([len(x) // 2 + 1 for x in ids], pa.int64()),
                     pa.array([nearby_key(np.frombuffer(x, dtype="<u2")) for x in ids], pa.int64())], ["doc_id", "ids", "n", "nearby"])

    return chosen.mapInArrow(run, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, ids binary, n long, nearby long")


#: Every token id's place in a random order.
_ID_RANK = np.argsort(np.argsort(_mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1)))).astype(np.uint16)


def nearby_key(ids: np.ndarray) -> int:
    """The ranks of the four ids that come first in a random order, the first one in the highest bits.

    Texts that share the first one are told apart by the second, and so on, however many they are.
    """
    ranks, key = _ID_RANK[ids], 0
    for _ in range(4):
        first = int(ranks.min()) if len(ranks) else 0xFFFF
        key = key << 16 | first
        ranks = ranks[ranks > first]
    return key - (1 << 63)


class LexicalIndex:
    """A BM25 inverted index over lists of token ids."""

    def __init__(self, texts: list[np.ndarray]):
        self.n = len(texts)
        sizes = np.array([len(t) for t in texts])
        pairs, counts = np.unique(np.repeat(np.arange(self.n, dtype=np.int64) << 16, sizes) | np.concatenate(texts), return_counts=True)
        texts_of, terms = pairs >> 16, pairs & 0xFFFF
        held_by = np.bincount(terms, minlength=1 << 16)
        rarity = np.log1p((self.n - held_by + 0.5) / (held_by + 0.5))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / sizes.mean())
        weights = rarity[terms] * counts * (SATURATION + 1) / (counts + norm[texts_of])
        self._first = np.searchsorted(texts_of, np.arange(self.n + 1))
        self._terms = terms
        order = np.argsort(terms, kind="stable")
        self._texts, self._weights = texts_of[order], weights[order]
        self._starts = np.concatenate([[0], np.cumsum(held_by)])
        common = np.flatnonzero(held_by * COMMON > self.n)
        self._row = np.full(1 << 16, -1)
        self._row[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), self.n))
        full = self._row[terms] >= 0
        self._rows[self._row[terms[full]], texts_of[full]] = weights[full]

    def neighbours(self, text: int, unused: np.ndarray) -> np.ndarray:
        """All unused texts that share a term with the text, best first by the scores of all its terms."""
        terms = self._terms[self._first[text]:self._first[text + 1]]
        rows = self._row[terms]
        scores = np.zeros(self.n)
        for row in rows[rows >= 0]:
            scores += self._rows[row]
        spans = [slice(self._starts[t], self._starts[t + 1]) for t in terms[rows < 0]]
        if spans:
            scores += np.bincount(np.concatenate([self._texts[s] for s in spans]), np.concatenate([self._weights[s] for s in spans]), self.n)
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(texts: list[np.ndarray], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pack texts into windows: pieces as (text, start, length, sequence, offset).

    Whole windows of long texts are sequences of their own.
    """
    pieces, sequence = [], 0
    done = np.zeros(len(texts), dtype=np.int64)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    for i in np.flatnonzero(sizes >= window).tolist():
        for _ in range(sizes[i] // window):
            pieces.append((i, int(done[i]), window, sequence, 0))
            done[i] += window
            sequence += 1
    unused = done < sizes
    index = LexicalIndex(texts) if unused.any() else None
    seed = 0
    while True:
        while seed < len(texts) and not unused[seed]:
            seed += 1
        if seed == len(texts):
            return pieces
        offset, queue = 0, iter([seed])
        while offset < window:
            i = next(queue, None)
            if i is None:
                rest = index.neighbours(seed, unused) if offset else []
                if not len(rest):  # nothing similar is left: the next unused text
                    rest = np.flatnonzero(unused[seed:])[:1] + seed
                if not len(rest):
                    break
                queue = iter(rest.tolist())
                continue
            length = int(min(window - offset, sizes[i] - done[i]))
            pieces.append((i, int(done[i]), length, sequence, offset))
            done[i] += length
            offset += length
            unused[i] = done[i] < sizes[i]
        sequence += 1


def key_ranges(total: int) -> int:
    """How many ranges of half a shard's tokens the input has; one if a single shard holds it all."""
    return 1 if total <= SHARD_TOKENS else -(-2 * total // SHARD_TOKENS)


def pack_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (its first token in the
    document), ``length``, ``ids`` (the tokens), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the sequence).  Every token lies in exactly one piece.  Null and empty texts have their end
    token only; repeated rows are packed each; ids may be null.
    """
    tokens = saved(token_ids(docs, tokenizer_file, doc_id, text), "token-ids")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    ranges = key_ranges(total)
    shards = range_partition(tokens.withColumn("salt", F.xxhash64("doc_id", "ids")), "nearby", "n", "salt", ranges, SHARD_TOKENS)

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["nearby", "salt"], kind="stable")
        texts = [np.frombuffer(x, dtype="<u2") for x in shard.ids]
        pieces = np.array(pack_shard(texts, window), dtype=np.int64)
        i, start, length, sequence, offset = pieces.T
        first = int(shard["__range"].iloc[0]) << 44 | int(shard["__part"].iloc[0]) << 24
        return pd.DataFrame({
            "doc_id": shard.doc_id.to_numpy()[i], "start": start, "length": length,
            "ids": [texts[a][b:b + c].astype("<u4").tobytes() for a, b, c in zip(i, start, length)],
            "doc_tokens": shard.n.to_numpy()[i], "sequence_id": first + sequence, "offset": offset})

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return shards.groupBy("__range", "__part").applyInPandas(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and give a checksum of every piece."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_checksums(pack_documents(load(spark, folder, "documents"), tokenizer))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the pieces' ids by the CRC-32 of their little-endian unsigned 32-bit integers."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
