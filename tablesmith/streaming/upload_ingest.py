"""Ingest uploaded CSV lines continuously, emitting cells once each file's header is known.

Lines may arrive before their upload's header line.  Each micro-batch:

* saves the header lines it brought (one row per upload, read back every batch);
* emits cells for its data lines, and for lines held from earlier batches,
  whose header has arrived by now;
* saves the lines still waiting for their header as the new pending set.

A batch therefore reads only its own rows, the pending set and the headers,
never the whole history.  Repeated ``(upload_id, line_no)`` rows are dropped
by streaming deduplication, whose state lives in the checkpoint, so copies
arriving in different batches count once.  Every output is written to its
batch's own folder and replaced if the batch is replayed, so a restart
neither loses nor repeats cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources import lines as csvlines
from tablesmith.streaming._batches import read_batches, run_available, write_batch

LINE_SCHEMA = "upload_id long, line_no int, line string"
CELL_SCHEMA = "upload_id long, line_no int, col_pos int, col_name string, value string"


def _pending_before(spark: SparkSession, pending: str, batch_id: int) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], LINE_SCHEMA)
    return read_batches(spark, pending, LINE_SCHEMA, upto=batch_id - 1) \
        .where(F.col("batch_id") == batch_id - 1).drop("batch_id")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    headers, pending, cells = f"{out}/headers", f"{out}/pending", f"{out}/cells"
    rows = batch.select("upload_id", "line_no", "line")
    write_batch(rows.where(F.col("line_no") == 0), headers, batch_id)
    known = read_batches(spark, headers, LINE_SCHEMA, upto=batch_id).drop("batch_id")
    waiting = rows.where(F.col("line_no") > 0).unionByName(_pending_before(spark, pending, batch_id))
    ids = known.select("upload_id")
    ready = waiting.join(ids, "upload_id", "left_semi")
    write_batch(waiting.join(ids, "upload_id", "left_anti"), pending, batch_id)
    needed_heads = known.join(ready.select("upload_id").distinct(), "upload_id", "left_semi")
    write_batch(csvlines.cells(ready.unionByName(needed_heads)), cells, batch_id)


def ingest_uploads(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over the Parquet line files at ``source``; return all cells so far."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).dropDuplicates(["upload_id", "line_no"])
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out))
    run_available(writer, f"{out}/checkpoint")
    return read_batches(spark, f"{out}/cells", CELL_SCHEMA).drop("batch_id")
