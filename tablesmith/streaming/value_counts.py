"""Keep value counts of chosen columns up to date while rows stream in.

A row whose key arrived before is a re-delivery and is ignored however late
it comes (streaming deduplication on the key).  Counts are a streaming
aggregation in update mode; every micro-batch writes the counts it changed,
and the current table holds, per value, the count from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.streaming._batches import read_batches, run_available, write_batch

COUNT_SCHEMA = "column string, value string, count long"


def current_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The counts table: per (column, value), the count written by the latest batch."""
    log = read_batches(spark, updates, COUNT_SCHEMA)
    latest = log.groupBy("column", "value").agg(F.max_by("count", "batch_id").alias("count"))
    return latest


def stream_value_counts(spark: SparkSession, source: str, schema, key: str, columns: Sequence[str],
                        out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).dropDuplicates([key])
    cells = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = cells.where(F.col("value").isNotNull()).groupBy("column", "value").count()
    updates = f"{out}/updates"
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, updates, bid))
    run_available(writer, f"{out}/checkpoint")
    return current_counts(spark, updates)
