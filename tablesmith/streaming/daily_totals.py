"""Maintain daily totals per series from readings as they arrive, with a lateness limit.

A reading is dropped as too late when its day is more than ``max_late_days`` before the
latest day of any reading recorded earlier (ties by ``reading_id``).  Only this order counts:
files may arrive in any other, and a reading from a late file can still show that one
counted before was too late.

So each batch saves when every day was first recorded, one small row a day.  From these rows
follows until when readings of any day count, and readings that came after that are dropped,
now or when the totals are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.text import iso_date
from tablesmith.streaming._batches import read_batches, run_available, write_batch

READING_SCHEMA = "series string, day date, value double, recorded struct<recorded_at: timestamp, reading_id: long>"
FIRST_SCHEMA = "day date, recorded struct<recorded_at: timestamp, reading_id: long>"


def _in_time(readings: DataFrame, firsts: DataFrame, max_late_days: int) -> DataFrame:
    """The readings recorded before any whose day is more than ``max_late_days`` later.

    ``firsts`` tells when days were first recorded.  The window sees one row per calendar day.
    """
    number: Column = F.unix_date("day")
    later = Window.orderBy(number).rangeBetween(max_late_days + 1, Window.unboundedFollowing)
    days = firsts.groupBy("day").agg(F.min("recorded").alias("first"))
    limits = days.select("day", F.min("first").over(later).alias("__until"))
    return readings.join(limits, "day").where(F.col("__until").isNull() | (F.col("recorded") < F.col("__until"))).drop("__until")


def totals_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, max_late_days: int) -> None:
    valid = batch.select("series", iso_date(F.col("day")).alias("day"), "value", F.struct("recorded_at", "reading_id").alias("recorded")) \
        .where(F.col("day").isNotNull())
    write_batch(valid.groupBy("day").agg(F.min("recorded").alias("recorded")), f"{out}/firsts", batch_id)
    firsts = read_batches(spark, f"{out}/firsts", FIRST_SCHEMA, upto=batch_id)
    write_batch(_in_time(valid, firsts, max_late_days), f"{out}/readings", batch_id)


def current_totals(spark: SparkSession, out: str, max_late_days: int = 60) -> DataFrame:
    readings = read_batches(spark, f"{out}/readings", READING_SCHEMA)
    counted = _in_time(readings, read_batches(spark, f"{out}/firsts", FIRST_SCHEMA), max_late_days)
    return counted.groupBy("series", "day").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_readings"))


def stream_daily_totals(spark: SparkSession, source: str, schema, out: str, max_late_days: int = 60,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: totals_batch(spark, df, bid, out, max_late_days))
    run_available(writer, f"{out}/checkpoint")
    return current_totals(spark, out, max_late_days)
