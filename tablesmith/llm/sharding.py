"""Shards of near equal size, cut by sampled splitters.

1. Draw a sample of record keys in which a record's chance grows with its size.
2. The sample's quantiles are the splitters: they cut the key space into many ranges
   of about the same number of bytes.
3. Measure every range.  One that is overfull (a key that many records share) is
   subdivided by a hash of the records' ids, so no task ever gets a hot key whole.
4. Number the records inside each range, add the ranges' offsets, and cut the
   resulting line of records into shards of equal size.

The key is a hash of the text, so equal texts lie side by side in one shard unless a
border falls among them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm._shared import saved, set_aside
from tablesmith.tables import load

#: Bytes a record takes besides its text.
RECORD_BYTES = 16
#: Stands for a null key.
_FIRST = -(1 << 63)


def weighted_splitters(keyed: DataFrame, ranges: int, per_range: int = 32) -> list[int]:
    """Draw a size-weighted key sample and return ``ranges - 1`` quantile boundaries at most.

    Each record gets the arrival time of a Poisson process whose rate is its size; the
    ``ranges * per_range`` earliest are the sample.  The times come from a hash of the
    record, so a recomputed task draws the same sample.
    """
    uniform = (F.pmod(F.xxhash64(F.lit("sample"), "key", "id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    sample = keyed.select("key", (-F.log(uniform) / F.col("size")).alias("arrival")) \
        .orderBy("arrival").limit(ranges * per_range)
    keys = np.sort(np.array([r.key for r in sample.select("key").collect()], dtype=np.int64))
    if not len(keys):
        return []
    at = np.arange(1, ranges) * len(keys) // ranges
    return sorted(set(keys[at].tolist()))


def range_partition(df: DataFrame, key: str, size: str, record_id: str, ranges: int, most: int | None = None) -> DataFrame:
    """Add ``__range`` and ``__part``: the record's key range, and its part of that range.

    A range has one part unless it holds more than ``most`` bytes (by default twice its fair
    share); then a hash of ``record_id`` deals its records out to enough parts.
    """
    keyed = df.select(F.coalesce(F.col(key), F.lit(_FIRST)).alias("key"), F.col(size).alias("size"), F.col(record_id).alias("id"))
    splitters = np.array(weighted_splitters(keyed, ranges), dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    filled = {r.range: r.bytes for r in keyed.groupBy(range_of("key").alias("range")).agg(F.sum("size").alias("bytes")).collect()}
    most = most or max(1, -(-2 * sum(filled.values()) // ranges))
    parts = F.array(*[F.lit(-(-filled.get(i, 1) // most)) for i in range(len(splitters) + 1)])
    return df.withColumn("__range", range_of(F.coalesce(F.col(key), F.lit(_FIRST)))) \
        .withColumn("__part", F.pmod(F.hash(F.lit("part"), record_id), F.get(parts, F.col("__range"))).cast("int"))


def assign_shards(df: DataFrame, shards: int, key: str, size: str, record_id: str, ranges: int | None = None) -> DataFrame:
    """Put every record into one of ``shards`` shards of near equal total ``size``.

    Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).
    ``key`` is a long column that orders the records, ``size`` a positive long column.
    Null keys and ids sort first.  Repeated rows get slots of their own.  Shard sizes
    differ from the mean by no more than one record at either end.  An empty table gives
    an empty result.  Own columns ``shard`` and ``slot`` get ``_before`` at their end.
    """
    spark = df.sparkSession
    df, names = set_aside(df, "shard", "slot")
    key, size, record_id = (names.get(c, c) for c in (key, size, record_id))
    ranges = ranges or max(4 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cut = range_partition(df, key, size, record_id, ranges).withColumns({
        "__key": F.coalesce(F.col(key), F.lit(_FIRST)), "__size": F.col(size)})
    order = Window.partitionBy("__range", "__part").orderBy("__key", F.col(record_id).asc_nulls_first())
    numbered = saved(cut.withColumns({
        "__row": F.row_number().over(order) - 1,
        "__before": F.sum("__size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__size")}), "shard-order")

    line = Window.orderBy("__range", "__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("__range", "__part").agg(F.count(F.lit(1)).alias("n"), F.sum("__size").alias("bytes")) \
        .select(F.col("__range").alias("__r"), F.col("__part").alias("__p"),
                F.coalesce(F.sum("n").over(line), F.lit(0)).alias("__first_row"),
                F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("__first_byte"))
    total = numbered.agg(F.sum("__size").alias("t")).scalar()
    middle = F.col("__first_byte") + F.col("__before") + F.col("__size") / 2
    placed = numbered.join(F.broadcast(offsets), (F.col("__range") == F.col("__r")) & (F.col("__part") == F.col("__p"))) \
        .withColumns({"shard": F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"),
                      "__row": F.col("__first_row") + F.col("__row")})
    first = placed.groupBy(F.col("shard").alias("__s")).agg(F.min("__row").alias("__shard_row"))
    return placed.join(F.broadcast(first), F.col("shard") == F.col("__s")) \
        .withColumn("slot", (F.col("__row") - F.col("__shard_row")).cast("long")) \
        .select(*df.columns, "shard", "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Deal all documents into shards of near equal size in bytes, for training readers.

    ``size`` is the text's UTF-8 length plus what a record takes besides (a null text has
    no length).  ``grown_shard`` stays null: shards by bytes move when their number grows.
    """
    docs = load(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return assign_shards(sized, shards, "text_hash", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
