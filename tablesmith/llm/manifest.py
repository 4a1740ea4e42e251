"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

The rows of every partition (a language, say) are the leaves of a tree, in key order.  A
run of FANOUT consecutive nodes has one parent, the digest of the run.  The partitions'
roots are the leaves of one more tree, whose root stands for the whole dataset.

Every level is one self-join: each node looks up the nodes beside it by position.  A
sibling's position is the node's own, shifted inside the run; with a fanout of two this is
the position with its last bit flipped.  The row in slot zero of each run then emits the parent.

A row's proof holds its siblings on every level.  Whoever has the row, its proof and the
root can tell whether the row was altered, without reading any other row.

Digests are SHA-256 over inputs laid end to end; digests are written as lowercase hex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._shared import ascii_lower, crc32_of_id, saved
from tablesmith.operators.ordering import with_position
from tablesmith.tables import load

FANOUT = 8
HEX_DIGITS = 64


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: each value as its UTF-8 byte count, a colon and the value, or ``-`` where it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _digest(digests: Column) -> Column:
    """The digest of digests laid end to end."""
    return F.unhex(F.sha2(_hex(digests).cast("binary"), 256))


def _with_runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Join every node (``tree, pos, digest``) with its whole run: adds ``run``, the run's digests laid end to end."""
    slot = F.col("pos") % fanout
    wanted = nodes.select("tree", "pos", "digest", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("shift")) \
        .select("tree", "pos", "digest", (F.col("pos") - slot + (slot + F.col("shift")) % fanout).alias("sibling"))
    beside = nodes.select("tree", F.col("pos").alias("sibling"), F.col("digest").alias("other"))
    met = wanted.join(beside, ["tree", "sibling"]).groupBy("tree", "pos", "digest") \
        .agg(F.array_sort(F.collect_list(F.struct("sibling", "other"))).alias("met"))
    return met.select("tree", "pos", "digest", F.aggregate("met", F.lit(b""), lambda all_, x: F.concat(all_, x["other"])).alias("run"))


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees from their leaves up, and the trees' roots (``tree, digest``).

    A tree with one node left is done; its root then moves up unchanged.
    """
    last = nodes.agg(F.max("pos")).first()[0] or 0
    levels = []
    while last > 0:
        level = saved(_with_runs(nodes, fanout), "manifest-level")
        levels.append(level)
        done = F.octet_length("run") == F.octet_length("digest")
        nodes = level.where(F.col("pos") % fanout == 0).select(
            "tree", F.floor(F.col("pos") / fanout).alias("pos"),
            F.when(done & (F.col("pos") == 0), F.col("digest")).otherwise(_digest(F.col("run"))).alias("digest"))
        last //= fanout
    return levels, nodes.select("tree", "digest")


def _with_paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Give the nodes of the lowest level their path to the top; ``tops`` (``tree, path`` and more) has the path from there on.

    A path lists a slot and the siblings' digests for each level; a level on which a tree was done already adds nothing.
    """
    above = tops.withColumn("pos", F.lit(0).cast("long"))
    for level in reversed(levels):
        slot, width = (F.col("pos") % fanout).cast("int"), F.octet_length("digest")
        siblings = F.concat(F.substring("run", F.lit(1), slot * width), F.substring("run", (slot + 1) * width + 1, F.octet_length("run")))
        step = F.when((F.col("pos") == 0) & (F.octet_length("run") == width), F.array().cast("array<struct<slot:int,siblings:binary>>")) \
            .otherwise(F.array(F.struct(slot.alias("slot"), siblings.alias("siblings"))))
        below = level.select("tree", "pos", F.floor(F.col("pos") / fanout).alias("up"), step.alias("step"))
        above = below.join(above.withColumnRenamed("pos", "up"), ["tree", "up"]) \
            .withColumn("path", F.concat("step", "path")).drop("up", "step")
    return above


def build_manifest(rows: DataFrame, partition: str, key: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """Build the trees over ``rows``, one for each value of ``partition``, with leaves in order of ``key``.

    ``leaf`` names the column with the rows' digests (lowercase hex).  Returns all columns and
    adds ``subroot`` (the partition's root), ``root`` (the dataset's) and ``path`` (the proof).

    Null partitions form a tree of their own, which comes first; null keys come first in their
    tree.  Rows with equal keys follow in order of their digests, so repeated rows give the same
    root wherever they lie.  An empty table has no rows and no root.  A column that has the name
    of an added one raises a ValueError.
    """
    if clash := {"subroot", "root", "path"} & set(rows.columns):
        raise ValueError(f"columns already exist: {', '.join(sorted(clash))}")
    if fanout < 2:
        raise ValueError("fanout must be 2 at least")
    # "-" sorts before "=", so null partitions come first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("-"))
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), tree.alias("tree"), F.col(key).alias("key"),
                        F.unhex(F.col(leaf)).alias("digest"))
    placed = with_position(saved(whole, "manifest-rows"), [F.col("key").asc_nulls_first(), F.col("digest")], ["tree"], "pos")
    leaves = saved(placed.select("row", "tree", (F.col("pos") - 1).alias("pos"), "digest"), "manifest-leaves")

    levels, subroots = _levels(leaves.drop("row"), fanout)
    subroots = with_position(subroots, [F.col("tree")], [], "pos").select("tree", (F.col("pos") - 1).alias("pos"), "digest")
    top_levels, root = _levels(subroots.select(F.lit("").alias("tree"), "pos", "digest"), fanout)
    root = root.select(_hex(F.col("digest")).alias("root")).first()

    start = subroots.sparkSession.createDataFrame([("", [])], "tree string, path array<struct<slot:int,siblings:binary>>")
    tops = _with_paths(top_levels, start, fanout).select("pos", "path")
    tops = subroots.join(tops, "pos").select("tree", _hex(F.col("digest")).alias("subroot"), "path")
    return leaves.select("row", "tree", "pos").join(_with_paths(levels, tops, fanout), ["tree", "pos"]) \
        .select("row.*", "subroot", F.lit(root and root.root).alias("root"), "path")


def fold(leaf: Column, path: Column) -> Column:
    """Recompute the root from a row's digest and its proof; only an unaltered row gives the manifest's root."""
    def up(own: Column, step: Column) -> Column:
        siblings, before = _hex(step["siblings"]), step["slot"] * HEX_DIGITS
        run = F.concat(F.substring(siblings, F.lit(1), before), own, F.substring(siblings, before + 1, F.length(siblings)))
        return F.sha2(run.cast("binary"), 256)
    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: its siblings, level by level."""
    return F.sha2(F.aggregate(path, F.lit(""), lambda all_, step: F.concat(all_, _hex(step["siblings"]))).cast("binary"), 256)


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents, one tree for each language, and check every row's proof.

    To show that the proofs catch changes, about a third of the documents are checked with their
    text in lower case; ``verified`` is false for those whose text had capitals.
    """
    docs = load(spark, folder, "documents")
    altered = F.when(F.pmod(crc32_of_id("doc_id"), F.lit(3)) == 0, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", row_digest(*rest, F.col("text")).alias("leaf"), row_digest(*rest, altered).alias("found"))
    built = build_manifest(leaves, "lang", "doc_id")
    checked = built.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                           fold(F.col("found"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
