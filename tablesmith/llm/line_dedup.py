"""Remove lines that many documents share, with a levelled index of sorted runs.

The index works like a log-structured merge tree.  Every batch of documents adds one
run: its line keys, sorted, each with the number of documents that hold it and the
largest id among them.  When a level has FANOUT runs, they are merged into one run of
the next level, so a key is rewritten only as often as there are levels.

A line is then anti-joined with the runs: it goes if enough documents hold its key
and a document with a larger id keeps it.  The anti-join works on keys and line
positions alone; the texts are cut at the positions that fail it.

Everything here is built from DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._shared import WORD_SPACES, ascii_lower, saved, set_aside
from tablesmith.storage import work_dir
from tablesmith.tables import load

FANOUT = 2


class LineRuns:
    """Sorted runs of line keys by level; ``add`` takes batches of ``(doc_id, keys)``."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def add(self, batch: DataFrame) -> None:
        """Add the run of one batch and merge full levels."""
        held = batch.select("doc_id", F.explode(F.array_distinct("keys")).alias("line")).where("line IS NOT NULL")
        run = self._run(held.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FANOUT:
                return
            run = self._run(self._merged(self.levels[level]))
            self.levels[level] = []
            level += 1

    def held_by(self, least: int) -> DataFrame:
        """The lines that at least so many documents hold, over all runs."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("n_docs") >= least)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        both = runs[0]
        for run in runs[1:]:
            both = both.unionByName(run)
        return both.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    @staticmethod
    def _run(counted: DataFrame) -> DataFrame:
        return saved(counted.sortWithinPartitions("line"), "line-run")


def line_keys(text: Column, shortest: int) -> Column:
    """A digest of each line's key, or null where the key is shorter than ``shortest`` code points."""
    def digest(line: Column) -> Column:
        bare = F.btrim(line, F.lit(WORD_SPACES))
        return F.when(F.char_length(bare) >= shortest, F.md5(ascii_lower(bare).cast("binary")))
    return F.transform(F.split(text, "\n"), digest)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 40,
                      least_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop lines found in at least ``least_docs`` documents, except in the largest id that holds them.

    A line's key is the line without white space at its ends and with A to Z lower-cased;
    lines with keys under ``shortest`` code points always stay.  Returns all columns of
    ``docs`` with the text changed, and adds ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text has one empty line; a null text becomes empty.  Repeated rows count
    as documents of their own, and those with the largest id all keep a line.  Null ids are
    smaller than any other.  Own columns ``n_lines`` and ``n_dropped`` get ``_before`` at their end.
    """
    spark = docs.sparkSession
    docs, names = set_aside(docs, "n_lines", "n_dropped")
    doc_id, text = names.get(doc_id, doc_id), names.get(text, text)
    body = F.coalesce(F.col(text), F.lit(""))
    folder = f"{work_dir(spark)}/line-keys-{uuid.uuid4().hex}"
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("text_hash"), line_keys(body, shortest).alias("keys")) \
        .where(F.exists("keys", lambda k: k.isNotNull())) \
        .withColumn("batch", F.pmod(F.hash("doc_id", "text_hash"), F.lit(batches)))
    keyed.write.partitionBy("batch").parquet(folder)
    keyed = spark.read.schema(keyed.schema).parquet(folder)

    runs = LineRuns()
    for batch in range(batches):
        runs.add(keyed.where(F.col("batch") == batch))
    shared = saved(runs.held_by(least_docs).select("line", "last_doc"), "shared-lines")

    found = keyed.select("doc_id", "text_hash", F.posexplode("keys").alias("pos", "line")).where("line IS NOT NULL") \
        .join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    cuts = found.groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash")) \
        .agg(F.sort_array(F.collect_set("pos")).alias("__cuts"))
    joined = docs.join(cuts, F.col(doc_id).eqNullSafe(F.col("__doc")) & (F.xxhash64(body) == F.col("__hash")), "left")
    split = joined.withColumns({"__lines": F.split(body, "\n"), "__cuts": F.coalesce("__cuts", F.array().cast("array<int>"))})
    # The kept stretches lie between the cuts: from one past a cut up to the next.
    edges = split.withColumns({"n_lines": F.size("__lines").cast("long"), "n_dropped": F.size("__cuts").cast("long"),
                               "__from": F.concat(F.array(F.lit(0)), F.transform("__cuts", lambda c: c + 1)),
                               "__to": F.concat("__cuts", F.array(F.size("__lines")))})
    stretches = F.transform(F.arrays_zip("__from", "__to"),
                            lambda e: F.slice(F.col("__lines"), e["__from"] + 1, e["__to"] - e["__from"]))
    whole = F.when(F.col("n_dropped") == 0, body).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return edges.withColumn(text, whole).select(*docs.columns, "n_lines", "n_dropped")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Take boilerplate lines out of all documents and digest what stays."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
