"""Idempotent per-batch writes and reads for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str, upto: int | None = None) -> DataFrame:
    """All committed batch folders (optionally those up to ``upto``), with a ``batch_id`` column."""
    try:
        df = spark.read.schema(f"{schema}, batch_id long").parquet(folder)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], f"{schema}, batch_id long")
        raise
    return df if upto is None else df.where(F.col("batch_id") <= upto)


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available now, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
