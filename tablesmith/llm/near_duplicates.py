"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set holds its distinct word shingles, lower-cased.  Documents are linked
when the Jaccard similarity of their sets reaches the threshold; a component is a group
of documents joined by links.

* Equal sets are merged first, so thousands of exact copies count as one document.
* The sketch of a set throws its shingles into COORDINATES bins, round after round with new
  hashes, and keeps each bin's earliest and smallest arrival.  After as many rounds as
  there are bins, every bin gets a round of its own, so none stays empty.  Two sets agree
  in a coordinate with a probability equal to their similarity, and the number of agreeing
  coordinates is as concentrated as with independent hashes.
* Sets that agree in all rows of a band share a bucket.  At a similarity of 0.85, two sets
  miss each other in all bands once in about 500,000 cases.
* A bucket's centre is the member that shares buckets with the most others, which in a
  group of copies is the text they all come from.  Every member is compared with it on the
  full sets.  Only members that aren't linked with the centre, the strays, are compared with
  the others.
* Strays meet the others by what sets them apart from the centre.  A stray that has none of
  its differences in common with another member is at least as far from that member as
  from the centre, so an index of the differences finds all its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._shared import saved, ship_package, text_bytes, text_slices
from tablesmith.llm.components import connected_components
from tablesmith.tables import load

BANDS, ROWS = 28, 6
COORDINATES = BANDS * ROWS
#: Differences from a centre that one task indexes, about; larger groups are compared in blocks.
DIFFERENCES = 2_000_000
#: Bits that mark the ids of texts to compare: 16 MB, however many there are.
ID_BITS = 1 << 27
#: Text hashed in one go, in bytes.
BLOCK = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_ODD = 0x9E3779B97F4A7C15
_LOW_HALF = np.uint64(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte, lower-cased; white space counts nothing.
_LETTER = np.where(_SPACE, np.uint64(0), _mix(_LOWER.astype(np.uint64) + np.uint64(_ODD)) | np.uint64(1))


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(BLOCK, _ODD), _powers(BLOCK, pow(_ODD, -1, 1 << 64))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of several texts, laid end to end in ``data``.

    Returns the hashes, the index of each text's first word (one more at the end), and
    where each word starts.
    """
    begins = np.zeros(len(data), dtype=bool)
    visible = ~_SPACE[data]
    begins[1:] = _SPACE[data[:-1]]
    begins[starts[:-1][starts[:-1] < len(data)]] = True
    at = np.flatnonzero(begins & visible)
    out = np.empty(len(at), dtype=np.uint64)
    first = 0
    while first < len(at):
        end = int(np.searchsorted(at, at[first] + BLOCK // 2))
        stop = int(at[end]) if end < len(at) else len(data)
        low = int(at[first])
        n = stop - low
        up, down = (_UP, _DOWN) if n <= BLOCK else (_powers(n, _ODD), _powers(n, pow(_ODD, -1, 1 << 64)))
        own = at[first:end] - low
        out[first:end] = np.add.reduceat(_LETTER[data[low:stop]] * up[:n], own) * down[own]
        first = end
    return _mix(out), np.searchsorted(at, starts), at


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's sorted set of 64-bit shingle hashes.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    data, starts = text_bytes(texts)
    hashes, first, _ = word_hashes(data, starts)
    salt = [np.uint64(pow(_ODD, 3 + 2 * i, 1 << 64)) for i in range(words)]
    rolled = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for i in range(words):
        rolled += hashes[i:len(rolled) + i] * salt[i]
    rolled = _mix(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            out.append(_mix(np.array([sum(int(h) * int(s) for h, s in zip(hashes[a:b], salt)) + b - a & (1 << 64) - 1], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The COORDINATES values of a set that isn't empty.

    Rounds of a small set are hashed together; a later round never replaces an earlier value.
    """
    t, unfilled = COORDINATES, np.iinfo(np.uint64).max
    bins = np.full(t, unfilled, dtype=np.uint64)
    done = 0
    while done < t and bins.max() == unfilled:
        rounds = np.arange(done, min(t, done + 1 + 1000 // len(shingles)), dtype=np.uint64)[:, None]
        h = _mix(shingles + (rounds + np.uint64(1)) * np.uint64(_ODD))
        at = ((h >> np.uint64(32)) * np.uint64(t) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(bins, at.ravel(), ((h & _LOW_HALF) | rounds << np.uint64(32)).ravel())
        done += len(rounds)
    for i in np.flatnonzero(bins == unfilled).tolist():
        h = _mix(shingles + np.uint64((t + i + 1) * _ODD & (1 << 64) - 1))
        bins[i] = (h & _LOW_HALF).min() | np.uint64(t + i << 32)
    return bins


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    weights = _mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    for ids, sets in _sets_of(batches, words):
        bands = [_mix((_mix(sketch(s)) * weights).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64) if len(s) else None
                 for s in sets]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), _totals(sets), _totals([_mix(s ^ np.uint64(_ODD)) for s in sets]),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "h1", "h2", "bands"])


def _totals(sets: list[np.ndarray]) -> pa.Array:
    """A hash of each set."""
    return pa.array(np.array([_mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64))


def _sets_of(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for part in text_slices(batches, 1):
        yield part.column(0), shingle_sets(part.column(1), words)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether the row is that document).

    Null and empty texts, and texts of white space only, have no shingles and are linked with
    nothing.  Rows with the same id count as one document.  Rows with a null id are never
    linked to others of their kind and stay; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    sketched = saved(chosen.mapInArrow(
        lambda batches: _sketches(batches, words), f"doc_id {id_type}, n_shingles long, h1 long, h2 long, bands array<long>"), "sketches")

    sets = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("h1", "h2", "n_shingles") \
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    sets = saved(sets.select(F.col("first.doc_id").alias("node"), "h1", "h2", "n_shingles", "first.bands"), "sets")
    compared = _differences(chosen, _spokes(sets), words, percent)
    links = compared.where("linked").select(F.col("centre").alias("a"), F.col("node").alias("b")) \
        .unionByName(_stray_links(compared, percent))
    roots = connected_components(links)

    group = sets.select("h1", "h2", "n_shingles", "node").join(roots, "node", "left") \
        .select("h1", "h2", "n_shingles", F.coalesce("root", "node").alias("root"))
    return sketched.select("doc_id", "n_shingles", "h1", "h2").join(group, ["h1", "h2", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _spokes(sets: DataFrame) -> DataFrame:
    """The members of all buckets with their buckets' centres: ``centre, centre_h1, node, h1``."""
    members = sets.select("node", "h1", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = saved(members.join(shared, "bucket"), "buckets")
    pull = placed.groupBy("node", "h1").agg(F.sum("n").alias("pull"))
    centres = placed.join(pull, ["node", "h1"]).groupBy("bucket").agg(F.max(F.struct("pull", "node", "h1")).alias("c")) \
        .select("bucket", F.col("c.node").alias("centre"), F.col("c.h1").alias("centre_h1"))
    return saved(placed.join(centres, "bucket").select("centre", "centre_h1", "node", "h1").distinct(), "spokes")


def _differences(docs: DataFrame, spokes: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare members with their centres: ``n`` (set size), ``apart`` (shingles that only one of both has) and ``linked``."""
    full = saved(_probably_among(docs, spokes.select(F.col("node").alias("doc_id"))).mapInArrow(
        lambda batches: _full_sets(batches, words),
        f"node {docs.schema['doc_id'].dataType.simpleString()}, h1 long, shingles array<long>"), "full-sets")
    centres = full.join(spokes.select(F.col("centre").alias("node"), F.col("centre_h1").alias("h1")).distinct(), ["node", "h1"]) \
        .groupBy(F.col("node").alias("centre"), F.col("h1").alias("centre_h1")).agg(F.first("shingles").alias("middle"))
    others = spokes.where("centre <> node OR centre_h1 <> h1").join(full, ["node", "h1"]).join(centres, ["centre", "centre_h1"])
    n, common = F.size("shingles"), F.size("shingles") - F.size("added")
    return saved(others.withColumns({"added": F.array_except("shingles", "middle"), "missing": F.array_except("middle", "shingles")})
                 .select("centre", "centre_h1", "node", n.alias("n"), F.concat("added", "missing").alias("apart"),
                         (100 * common.cast("long") >= percent * (n + F.size("missing")).cast("long")).alias("linked")), "differences")


def _probably_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ids are wanted, and a few others, without shuffling any text.

    The hashes of the wanted ids are marked in ID_BITS bits, which every task gets whole; a document
    stays if its own bit is set.  Later joins drop the others.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    marks = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "bucket") \
        .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets_of(batches, words):
        yield pa.RecordBatch.from_arrays(
            [ids, _totals(sets), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "h1", "shingles"])


def _stray_links(compared: DataFrame, percent: int) -> DataFrame:
    """Links between members of a group of which one at least isn't linked with the centre."""
    key = ["centre", "centre_h1"]
    groups = compared.groupBy(key).agg(F.count(F.lit(1)).alias("members"), F.count_if(~F.col("linked")).alias("strays"),
                                       F.sum(F.size("apart")).alias("size")) \
        .where("members > 1 AND strays > 0").select(*key, F.ceil(F.col("size") / DIFFERENCES).cast("int").alias("blocks"))
    held = compared.join(groups, key)
    own, every = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    strays = held.where("NOT linked").select(*key, "node", "n", "apart", own.alias("sb"), every.alias("mb"), F.lit(True).alias("stray"))
    members = held.select(*key, "node", "n", "apart", own.alias("mb"), every.alias("sb"), F.lit(False).alias("stray"))
    kind = compared.schema["node"].dataType.simpleString()
    return strays.unionByName(members).groupBy(*key, "sb", "mb") \
        .applyInPandas(lambda x: links_by_differences(x[x.stray], x[~x.stray], percent), f"a {kind}, b {kind}")


def links_by_differences(strays: pd.DataFrame, members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Link strays with members (``node, n, apart``) of the same centre.

    Sizes of intersections follow from the differences that two sets have in common.  Of the
    links to members that earlier links have joined already, one is returned.
    """
    found_a, found_b = [], []
    if len(strays) and len(members):
        sizes = members.apart.map(len).to_numpy()
        items = np.concatenate(members.apart.to_list())
        order = np.argsort(items, kind="stable")
        items, owner = items[order], np.repeat(np.arange(len(members)), sizes)[order]
        totals, group = members.n.to_numpy(), np.arange(len(members))
        for i, (n, apart) in enumerate(zip(strays.n, strays.apart)):
            low, high = np.searchsorted(items, apart, "left"), np.searchsorted(items, apart, "right")
            counts = high - low
            at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owner[at], minlength=len(members))
            near = np.flatnonzero(shared)
            both = n + totals[near]
            common = (both - (len(apart) + sizes[near] - 2 * shared[near])) // 2
            near = near[100 * common >= percent * (both - common)]
            joined, first = np.unique(group[near], return_index=True)
            found_a += [i] * len(first)
            found_b += near[first].tolist()
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return pd.DataFrame({"a": strays.node.to_numpy()[found_a], "b": members.node.to_numpy()[found_b]})


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by shingles of three words and a similarity of 0.85, so that one of each group can stay."""
    return near_duplicate_groups(load(spark, folder, "documents"), words=3, percent=85)
