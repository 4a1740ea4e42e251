"""Streaming jobs over the tables, run until everything available is processed.

Each job's state and output live under the shared work folder, scoped by the
input folder, so running a job again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.storage import table_path
from tablesmith.streaming.daily_totals import stream_daily_totals as _daily
from tablesmith.streaming.upload_ingest import ingest_uploads
from tablesmith.streaming.value_counts import stream_value_counts

VALUE_COUNT_COLUMNS = ["source", "sector", "country", "unit"]


def _path(folder: str, name: str) -> str:
    """The table as a stream source: a glob that matches exactly its one file or folder."""
    return f"{folder.rstrip('/')}/{name}.[p]arquet"


def stream_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = table_path(spark, "stream_upload_ingest", folder, "pending-set layout")
    return ingest_uploads(spark, _path(folder, "upload_lines"), out)


def stream_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    src = _path(folder, "observations")
    schema = spark.read.parquet(f"{folder.rstrip('/')}/observations.parquet").schema
    return stream_value_counts(spark, src, schema, "obs_id", VALUE_COUNT_COLUMNS,
                               table_path(spark, "stream_value_frequencies", folder))


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    src = _path(folder, "readings")
    schema = spark.read.parquet(f"{folder.rstrip('/')}/readings.parquet").schema
    return _daily(spark, src, schema, table_path(spark, "stream_daily_totals", folder, "readings and first records"))
