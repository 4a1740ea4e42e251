"""Byte-level BPE: encode whole texts with the tokenizers library, decode by reversing its byte table.

A rank file lists byte strings by merge rank.  The library's BPE model works on
characters, so every byte is written as one printable character; a token's merges
are all splits of it into two other tokens, in rank order, which gives the ids that
merging by rank gives.

A text is cut before each space that follows a visible character.  The split
pattern always starts a new match there, so the pieces can be encoded one by one
and, being mostly words, each distinct piece only once per Python worker.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tablesmith.llm._shared import ship_package
from tablesmith.tables import load

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the class \s of the split pattern has it.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
#: Distinct pieces a worker remembers before it starts anew; longer pieces are never remembered.
REMEMBERED, REMEMBERED_LENGTH = 600_000, 64


def byte_characters() -> dict[int, str]:
    """One printable character for each byte: itself where printable in Latin-1, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Read a rank file: on each line a token's bytes in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class ByteBpe:
    """Encoder and decoder for one rank file, with a memory of the pieces met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        letters = byte_characters()
        spelled = {token: "".join(map(letters.__getitem__, token)) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.__getitem__):
            halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
            halves.sort(key=lambda pair: max(ranks[pair[0]], ranks[pair[1]]))
            merges += [(spelled[a], spelled[b]) for a, b in halves]
        self.tokenizer = Tokenizer(models.BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids."""
        return [np.frombuffer(ids, dtype="<u4") for ids in self.encode_to_bytes(texts)]

    def encode_to_bytes(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return encode_pieces(self.tokenizer, self._known, PIECES, texts)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """For each id, the index of the character in which its first byte lies.

        Ids that split a character share its index.
        """
        tokens = [self.bytes_of[i] for i in ids.tolist()]
        starts = np.cumsum([0, *map(len, tokens)])[:-1]
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        return (np.cumsum((data & 0xC0) != 0x80) - 1)[starts] if len(ids) else np.zeros(0, np.int64)

    def decode_to_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes the ids stand for; bytes of split characters meet again here."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text; bytes that form no character (ids cut out of a text) become U+FFFD."""
        return self.decode_to_bytes(ids).decode("utf-8", errors="replace")


def encode_pieces(tokenizer: Tokenizer, known: dict[str, bytes], pieces: re.Pattern, texts: list[str]) -> list[bytes]:
    """Encode texts whose pieces can be encoded one by one; ``known`` remembers pieces between calls."""
    out = []
    step = 500_000  # characters looked at together
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= step):
            size += len(texts[end])
            end += 1
        cut = [pieces.findall(t) for t in texts[start:end]]
        new = list(set().union(*cut).difference(known))
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set().union(*cut))
        found = {}
        for i in range(0, len(new), 5_000):  # an encoding takes far more memory than its ids
            part = new[i:i + 5_000]
            found.update((piece, np.array(e.ids, dtype="<u4").tobytes())
                         for piece, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)))
        long = {piece: found[piece] for piece in new if len(piece) > REMEMBERED_LENGTH}
        known.update(found)
        out += [b"".join(map(known.__getitem__, words)) for words in cut]
        for piece in long:
            del known[piece]
        start = end
    return out


_loaded: dict[str, ByteBpe] = {}


def loaded(data: bytes) -> ByteBpe:
    """The encoder for a rank file's content, built once per Python worker."""
    key = hashlib.sha256(data).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(parse_ranks(data))
    return _loaded[key]


def encode_texts(df: DataFrame, ranks_file: str, text: str = "text", keep: tuple[str, ...] = (),
                 offsets: bool = False) -> DataFrame:
    """Encode a text column: the columns ``keep``, then ``ids`` and, if asked for, ``offsets``.

    A null text counts as empty and has no ids.  ``offsets`` gives each id's first
    character in the text.  Other columns are left out, whatever their names.
    """
    return _per_batch(df, ranks_file, text, keep, "ids array<int>" + ", offsets array<int>" * offsets, _encoded)


def decode_ids(df: DataFrame, ranks_file: str, ids: str = "ids", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode a column of id lists: the columns ``keep``, then ``text``.  A null list gives an empty text."""
    return _per_batch(df, ranks_file, ids, keep, "text string", _decoded)


def round_trip_digests(df: DataFrame, ranks_file: str, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode, decode, and give the number of ids and SHA-256 digests of the ids and of the decoded bytes."""
    return _per_batch(df, ranks_file, text, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _per_batch(df: DataFrame, ranks_file: str, column: str, keep: tuple[str, ...], added: str, work) -> DataFrame:
    spark = df.sparkSession
    ship_package(spark)
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    chosen = df.select(*[df[c] for c in keep], df[column].alias("__value"))
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # long texts: few at a time
                part = batch.slice(start, 500)
                columns = work(bpe, part.column(part.num_columns - 1), added)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns.values()], [*keep, *columns])

    return chosen.mapInArrow(run, schema)


def _encoded(bpe: ByteBpe, texts: pa.Array, added: str) -> dict[str, pa.Array]:
    ids = bpe.encode([t or "" for t in texts.to_pylist()])
    out = {"ids": pa.array(ids, pa.list_(pa.int32()))}
    if "offsets" in added:
        out["offsets"] = pa.array([bpe.offsets(x) for x in ids], pa.list_(pa.int32()))
    return out


def _decoded(bpe: ByteBpe, lists: pa.Array, added: str) -> dict[str, pa.Array]:
    return {"text": pa.array([bpe.decode(np.array(x or [], dtype=np.int64)) for x in lists.to_pylist()], pa.string())}


def _digests(bpe: ByteBpe, texts: pa.Array, added: str) -> dict[str, pa.Array]:
    ids = bpe.encode_to_bytes([t or "" for t in texts.to_pylist()])
    back = [bpe.decode_to_bytes(np.frombuffer(x, dtype="<u4")) for x in ids]
    sha = lambda values: pa.array([hashlib.sha256(x).hexdigest() for x in values], pa.string())
    return {"n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids_sha256": sha(ids), "decoded_sha256": sha(back)}


def documents_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, to prove that no text changes on the way.

    Per document: ``doc_id``, its number of ids, and digests of the ids and the decoded bytes.
    """
    import os

    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(load(spark, folder, "documents"), ranks, keep=("doc_id",))
