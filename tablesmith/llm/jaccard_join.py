"""Exact similarity join of documents by their word n-grams, for groups of similar texts.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold.

* Equal sets are joined first, and one document stands for each set.
* Every larger set is cut into as many parts as all sets of about its size, by the hashes of its
  shingles.  Linked sets differ in few shingles, so most of their parts are equal.  In many documents, single
  shingles meet by chance; parts with several shingles hardly ever do.  Small sets keep single shingles as parts.
* Parts that a single set has are put first in the order of all parts, the others follow by size.  Two
  linked sets must share one of their first parts, so a set of mostly own text meets no other.
* Each shared part has a list of its sets, by size.  The list is cut into blocks where no set
  reaches the sizes that follow; sets in different blocks are never compared.
* In a block every set is compared with one of them, the centre.  The others' answers follow from
  the centre's: sets linked with it are joined already, and for the rest, the strays, the
  sizes of intersections are derived from the shingles in which both differ from the centre.

No link is lost on the way: every linked pair shares a block, and so a centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._packed import bucket_count, dealt, gathered, marked, marks_of
from tablesmith.llm._shared import saved, ship_package, text_slices
from tablesmith.llm.components import connected_components
from tablesmith.llm.near_duplicates import _mix, links_by_differences, shingle_sets
from tablesmith.tables import load

#: Shingles whose parts a task holds before it hands them on.
MOST_HELD = 1 << 22
#: Sets with fewer shingles aren't cut into parts.
SMALL_SET = 40
#: Comparisons of strays with members of their group, and differences of members, that one task gets, about.
COMPARISONS, DIFFERENCES = 4_000_000, 2_000_000
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def _set_hash(shingles: np.ndarray, which: int) -> int:
    """A hash of a whole set, as a signed number."""
    x = (shingles ^ shingles >> np.uint64(29)) * _MIXERS[which]
    return int((x ^ x >> np.uint64(32)).sum(dtype=np.uint64).view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], words: int, marks: Broadcast | None = None) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids and shingle sets of ``key, doc_id, text``; with ``marks``, only of documents whose keys are marked."""
    for part in text_slices(batches, 2):
        if marks is not None:
            part = part.filter(pa.array(marked(marks.value, part.column(0).to_numpy().view(np.uint64))))
        if part.num_rows:
            yield part.column(1), shingle_sets(part.column(2), words)


def _set_sizes(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches, words):
        hashes = [pa.array([_set_hash(s, k) for s in sets], pa.int64()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), *hashes], ["doc_id", "n_shingles", "h1", "h2"])


def _twice_at_most(shingles: np.ndarray) -> np.ndarray:
    """The shingles, sorted, without third and later copies."""
    shingles = np.sort(shingles)
    return shingles[np.append([True, True], shingles[2:] != shingles[:-2])[:len(shingles)]]


def _size_limits(percent: int) -> np.ndarray:
    """Where classes of set sizes end.  Linked sets are in the same class or in neighbouring ones."""
    limits = [SMALL_SET]
    while limits[-1] < 1 << 40:
        limits.append(-(-limits[-1] * max(150, -(-10_000 // percent)) // 100))
    return np.array(limits)


@lru_cache(maxsize=None)
def _cuts(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of sets with up to ``largest`` shingles begin, and a random number for each part.

    There are more parts than two linked sets can have differences.
    """
    parts = 2 * largest * (100 - percent) // (100 + percent) * 5 // 4 + 2
    begins = np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)
    return begins, _mix(np.arange(parts, dtype=np.uint64) + np.uint64(largest << 32))


def parts_of(shingles: np.ndarray, percent: int, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Cut a sorted set into parts, once for its own class of sizes and once for the next if it can link with sets there.

    Yields hashes of the parts, their numbers of shingles, and how many parts must be looked
    at: in any order of all parts, linked sets share one of their first so many.
    """
    n = len(shingles)
    reach = 100 * n // percent
    for k in sorted({int(np.searchsorted(limits, size, "right")) for size in (n, reach)}):
        if k == 0:
            yield shingles, np.full(n, 2), n - -(-percent * n // 100) + 1
            continue
        largest = int(limits[k]) - 1
        begins, salt = _cuts(largest, percent)
        edges = np.append(np.searchsorted(shingles, begins), n)
        totals = np.append(np.uint64(0), np.cumsum(shingles, dtype=np.uint64))[edges]
        yield _mix(np.diff(totals) + salt), np.diff(edges), (n + min(reach, largest)) * (100 - percent) // (100 + percent) + 1


def _all_parts(batches: Iterator[pa.RecordBatch], words: int, percent: int, marks: Broadcast, buckets: int) -> Iterator[pa.RecordBatch]:
    """All sets' parts of two shingles or more, dealt to buckets; the upper half of a hash chooses the bucket, the lower half is sent."""
    limits, held, size = _size_limits(percent), [], 0
    for _, sets in _sets(batches, words, marks):
        held += [parts[sizes > 1] for s in sets for parts, sizes, _ in parts_of(s, percent, limits)]
        size += sum(map(len, sets))
        if size > MOST_HELD:
            x = _twice_at_most(np.concatenate(held))
            yield dealt(x, buckets, low=x.astype(np.uint32))
            held, size = [], 0
    if held:
        x = _twice_at_most(np.concatenate(held))
        yield dealt(x, buckets, low=x.astype(np.uint32))


def _repeated(bucket: pa.Table) -> pa.Table:
    low = np.sort(gathered(bucket, "low", np.uint32))
    return pa.table({"low": np.unique(low[1:][low[1:] == low[:-1]]).astype(np.int64)})


def _first_parts(batches: Iterator[pa.RecordBatch], words: int, percent: int, marks: Broadcast, shared: Broadcast,
                 buckets: int) -> Iterator[pa.RecordBatch]:
    """Index entries of each set's first parts that other sets may have: the part, the set, its size, and how many shingles surely differ."""
    limits = _size_limits(percent)
    for _, sets in _sets(batches, words, marks):
        entries = []
        for s in sets:
            for parts, sizes, first in parts_of(s, percent, limits):
                common = marked(shared.value, parts) | (sizes < 2)
                own = len(parts) - int(common.sum())
                if first > own:
                    single = parts is s
                    parts, sizes = parts[common], sizes[common]
                    found = parts[np.lexsort((parts, -sizes))[:first - own]]
                    differ = own + np.arange(len(found)) if single else np.zeros(len(found))
                    entries.append((found, np.full(len(found), _set_hash(s, 0)), np.full(len(found), len(s)), differ))
        if entries:
            part, node, size, position = map(np.concatenate, zip(*entries))
            yield dealt(part, buckets, shingle=part, node=node, size=size.astype(np.int32), position=position.astype(np.int32))


def centres_of_blocks(shingle: np.ndarray, node: np.ndarray, size: np.ndarray, position: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the shingles' lists into blocks and return each member with its block's centre, without repetitions."""
    order = np.lexsort((size, shingle))
    shingle, node, size, position = shingle[order], node[order], size[order].astype(np.int64), position[order]
    lists = np.cumsum(np.diff(shingle, prepend=~shingle[:1]) != 0) << 33
    reach = np.maximum.accumulate(lists + 100 * (size - position) // percent)
    begins = np.flatnonzero(np.append(True, (lists + size)[1:] > reach[:-1])[:len(node)])
    if not len(begins):
        return node, node
    centre = np.repeat(np.minimum.reduceat(node, begins), np.diff(begins, append=len(node)))
    pairs = np.unique(np.stack([centre, node])[:, centre != node], axis=1)
    return pairs[0], pairs[1]


def _centres(bucket: pa.Table, percent: int) -> pa.Table:
    kinds = {"shingle": np.uint64, "node": np.int64, "size": np.int32, "position": np.int32}
    centre, node = centres_of_blocks(*(gathered(bucket, name, kind) for name, kind in kinds.items()), percent)
    return pa.table({"centre_hash": centre, "node_hash": node})


def _full_sets(batches: Iterator[pa.RecordBatch], words: int, marks: Broadcast) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches, words, marks):
        yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Find the groups of documents linked by a similarity of ``percent`` / 100 or more.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links.

    Texts with fewer than ``words`` words have one shingle.  Null and empty texts, and texts of white
    space only, have none and are linked with nothing.  Rows with the same id count as one document.
    Rows with a null id are linked with nothing and have no component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.xxhash64(doc_id).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    buckets = bucket_count(texts, "text")
    sizes = saved(texts.mapInArrow(lambda b: _set_sizes(b, words), f"doc_id {kind}, n_shingles long, h1 long, h2 long"), "set-sizes")
    sets = saved(sizes.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("h1", "h2", "n_shingles").agg(F.min("doc_id").alias("node")), "sets")

    firsts = spark.sparkContext.broadcast(marks_of(sets, F.xxhash64("node")))
    repeated = texts.mapInArrow(lambda b: _all_parts(b, words, percent, firsts, buckets), "bucket int, low binary") \
        .groupBy("bucket").applyInArrow(_repeated, "low long")
    shared = spark.sparkContext.broadcast(marks_of(repeated, F.col("low")))
    entries = texts.mapInArrow(lambda b: _first_parts(b, words, percent, firsts, shared, buckets),
                               "bucket int, shingle binary, node binary, size binary, position binary")
    spokes = entries.groupBy("bucket").applyInArrow(lambda b: _centres(b, percent), "centre_hash long, node_hash long").distinct()
    spokes = _widest(saved(spokes, "blocks"))
    for side in ("centre", "node"):
        spokes = spokes.join(sets.select(F.col("h1").alias(f"{side}_hash"), F.col("node").alias(side)), f"{side}_hash")
    spokes = saved(spokes.where("centre <> node").select("centre", "node"), "spokes")

    compared = _compared(texts, spokes, kind, words, percent)
    links = compared.where("linked").select(F.col("centre").alias("a"), F.col("node").alias("b")).unionByName(_stray_links(compared, kind, percent))
    groups = sets.join(connected_components(links), "node", "left").select("h1", "h2", "n_shingles", F.coalesce("root", "node").alias("root"))
    grouped = sizes.join(groups, ["h1", "h2", "n_shingles"], "left")
    return grouped.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))


def _widest(spokes: DataFrame) -> DataFrame:
    """Leave out centres whose members all belong to another centre too, and so meet there.

    A centre has the smallest hash of its members, so no two centres are left out for each other.
    """
    wider = spokes.groupBy(F.col("node_hash").alias("centre_hash")).agg(F.min("centre_hash").alias("wider"))
    there = spokes.select(F.col("centre_hash").alias("wider"), "node_hash", F.lit(1).alias("there"))
    spare = spokes.join(wider, "centre_hash").join(there, ["wider", "node_hash"], "left") \
        .groupBy("centre_hash").agg(F.count("there").alias("there"), F.count(F.lit(1)).alias("members")).where("there = members").select("centre_hash")
    return spokes.join(spare, "centre_hash", "left_anti")


def _compared(texts: DataFrame, spokes: DataFrame, kind: str, words: int, percent: int) -> DataFrame:
    """Every member with its centre: its size ``n``, the shingles ``apart`` that only one of both has, and whether they are ``linked``.

    The centre itself is a member too, with nothing apart.
    """
    centres = spokes.select("centre").distinct()
    members = spokes.unionByName(centres.withColumn("node", F.col("centre")))
    wanted = texts.sparkSession.sparkContext.broadcast(marks_of(members, F.xxhash64("node")))
    full = saved(texts.mapInArrow(lambda b: _full_sets(b, words, wanted), f"node {kind}, shingles array<long>"), "full-sets").dropDuplicates(["node"])
    middle = centres.join(full.select(F.col("node").alias("centre"), F.col("shingles").alias("middle")), "centre")
    both = members.join(full, "node").join(middle, "centre") \
        .withColumns({"added": F.array_except("shingles", "middle"), "missing": F.array_except("middle", "shingles")})
    n, common = F.size("shingles"), F.size("shingles") - F.size("added")
    linked = 100 * common.cast("long") >= percent * (n + F.size("missing")).cast("long")
    return saved(both.select("centre", "node", n.alias("n"), F.concat("added", "missing").alias("apart"), linked.alias("linked")), "compared")


def _stray_links(compared: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links between two members of a group of which one at least isn't linked with the centre.

    Large groups are split both ways, so that every stray still meets every member in one task.
    """
    groups = compared.groupBy("centre").agg(F.count(F.lit(1)).alias("members"), F.count_if(~F.col("linked")).alias("strays"),
                                            F.sum(F.size("apart")).alias("size")).where("strays > 0 AND members > 2")
    parts = groups.select("centre", F.ceil(F.col("size") / DIFFERENCES).cast("int").alias("down"),
                          F.ceil(F.col("strays") * F.col("members") / COMPARISONS).cast("int").alias("across"))
    held = compared.join(parts, "centre")
    own = lambda of: F.pmod(F.xxhash64("node"), of).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    strays = held.where("NOT linked").select("centre", "node", "n", "apart", own("across").alias("x"), every("down").alias("y"), F.lit(True).alias("stray"))
    members = held.select("centre", "node", "n", "apart", own("down").alias("y"), every("across").alias("x"), F.lit(False).alias("stray"))
    return strays.unionByName(members).groupBy("centre", "x", "y") \
        .applyInPandas(lambda g: links_by_differences(g[g.stray], g[~g.stray], percent), f"a {kind}, b {kind}")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of five-word shingles are similar by 0.8 or more."""
    return similar_texts(load(spark, folder, "documents"))
