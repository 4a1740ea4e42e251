"""Prepare a corpus of documents for training a language model, from raw rows to packed sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run`` writes each
stage's result under the shared checkpoint folder and reads it back for the next, so a
lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._shared import own_columns, saved, set_aside
from tablesmith.llm.line_dedup import drop_shared_lines
from tablesmith.llm.line_quality import fit_documents, score_documents
from tablesmith.llm.near_duplicates import near_duplicate_groups
from tablesmith.llm.packing import pack_documents
from tablesmith.llm.quality_rules import accepted, fit_rules
from tablesmith.tables import load


def reject_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that learned, readable rules call bad."""
    return accepted(docs, fit_rules(docs, load(spark, folder, "labels")))


def reject_by_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which too much consists of bad lines.

    The classifier learns from all documents of the folder: hardly any bad ones are left here.
    """
    field = fit_documents(load(spark, folder, "documents"), load(spark, folder, "labels"))
    return score_documents(docs, field).where("score >= 0.5").select(*own_columns(docs.columns, set_aside(docs, "score")[1]))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that five or more documents share, but for one copy."""
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return drop_shared_lines(docs).withColumn("n_chars", F.when(F.col("n_dropped") > 0, size).otherwise(F.col("n_chars"))) \
        .select(*own_columns(docs.columns, set_aside(docs, "n_lines", "n_dropped")[1]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    gone = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences next to their lexical neighbours: their tokens, with checksums."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_by_lines),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
