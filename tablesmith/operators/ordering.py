"""Sorting, paging and positions in a sorted order.

Positions (1-based ranks in a total order, optionally restarting per group)
are computed without a single-partition window: the rows are range-partitioned
and sorted by Spark, saved once to the checkpoint folder, then each row's
position is its partition's offset plus its index inside the partition.  The
offsets come from a table with one row per partition and group, so a hot group
that spans many partitions is numbered by many tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.text import quoted
from tablesmith.operators._common import is_floating, require_columns
from tablesmith.storage import reliable_checkpoint

# Index bits of monotonically_increasing_id(); the partition id sits above them.
_ROW_BITS = 33


def _direction(spec) -> tuple[str, bool]:
    if isinstance(spec, str):
        return spec, True
    name, d = spec
    if isinstance(d, bool):
        return name, d
    d = str(d).lower()
    if d not in ("asc", "desc"):
        raise ValueError(f"direction must be asc or desc, not {d!r}")
    return name, d == "asc"


def sort_keys(df: DataFrame, by: Sequence) -> list[Column]:
    """Sort expressions for ``[(column, "asc"|"desc"), ...]``; missing values last both ways.

    NaN sorts as missing.  Text compares by Unicode code point.
    """
    keys = []
    for spec in by:
        name, asc = _direction(spec)
        require_columns(df, [name])
        c = quoted(name)
        if is_floating(df, name):
            c = F.nanvl(c, F.lit(None).cast("double"))
        keys.append(c.asc_nulls_last() if asc else c.desc_nulls_last())
    return keys


def sort_rows(df: DataFrame, by: Sequence) -> DataFrame:
    """Sort on several columns, each with its own direction, missing values last."""
    return df.orderBy(*sort_keys(df, by))


def page_rows(df: DataFrame, by: Sequence, page: int = 0, size: int = 8,
              row_col: str = "page_row") -> DataFrame:
    """One zero-based page of ``size`` rows in the given order, numbered from 0 in ``row_col``.

    Spark plans ``orderBy + offset + limit`` as a top-k (``TakeOrderedAndProject``),
    so only ``(page + 1) * size`` rows per partition are kept while scanning.
    For a stable page the order should end in a unique key.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    keys = sort_keys(df, by)
    top = df.orderBy(*keys).offset(page * size).limit(size)
    # At most `size` rows remain, all in one partition, so this window is tiny.
    w = Window.orderBy(*keys)
    return top.withColumn(row_col, (F.row_number().over(w) - 1).cast("int"))


def save_pages(df: DataFrame, by: Sequence, path: str, range_rows: int = 1_000_000) -> None:
    """Save a table for browsing in one order: sorted once, numbered, and filed in ranges of ``range_rows`` rows.

    :func:`read_page` then reads the one or two ranges that a page lies in, however deep it is.
    """
    placed = with_position(df, sort_keys(df, by), name="__row")
    placed.withColumn("__range", F.floor((F.col("__row") - 1) / range_rows)) \
        .write.mode("overwrite").partitionBy("__range").parquet(path)


def read_page(spark: SparkSession, path: str, page: int, size: int = 8, row_col: str = "page_row", range_rows: int = 1_000_000) -> DataFrame:
    """One zero-based page of a table saved by :func:`save_pages`; -1 is the last page, -2 the one before it.

    ``range_rows`` is what the table was saved with.
    """
    rows = spark.read.parquet(path)
    if page < 0:
        page += -(-(rows.agg(F.max("__row")).first()[0] or 0) // size)
    first = page * size
    held = rows.where(F.col("__range").between(first // range_rows, (first + size - 1) // range_rows))
    return held.where(F.col("__row").between(first + 1, first + size)).orderBy("__row") \
        .withColumn(row_col, (F.col("__row") - 1 - first).cast("int")).drop("__row", "__range")


def with_position(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                  name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``, restarting for each ``partition_by`` group.

    Rows that tie on every key receive adjacent positions in arbitrary order.
    """
    group = [quoted(c) for c in partition_by]
    sorted_df = df.orderBy(*group, *order)
    sorted_df = reliable_checkpoint(sorted_df)
    pid = F.spark_partition_id()
    idx = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)
    tagged = sorted_df.withColumn("__pid", pid).withColumn("__idx", idx)
    gcols = list(partition_by)
    blocks = tagged.groupBy("__pid", *[quoted(c) for c in gcols]).agg(
        F.min("__idx").alias("__first"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*[quoted(c) for c in gcols]).orderBy("__pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0))) \
        .drop("__n")
    renamed = offsets.select(
        F.col("__pid").alias("__opid"), "__first", "__before",
        *[quoted(c).alias(f"__g{i}") for i, c in enumerate(gcols)])
    cond = tagged["__pid"] == renamed["__opid"]
    for i, c in enumerate(gcols):
        cond = cond & tagged[c].eqNullSafe(renamed[f"__g{i}"])
    joined = tagged.join(renamed, cond, "inner")
    return joined.withColumn(name, F.col("__before") + F.col("__idx") - F.col("__first") + 1) \
        .drop("__pid", "__opid", "__idx", "__first", "__before",
              *[f"__g{i}" for i in range(len(gcols))])


def running_total(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                  weight: str = "count", name: str = "cum") -> DataFrame:
    """Add the inclusive running sum of ``weight`` in ``order``, restarting per group.

    Same plan as :func:`with_position`: a range-partitioned sort saved once,
    per-partition block totals, offsets from a small table, and a running sum
    inside each partition.  No group is ever gathered into one task.
    """
    group = [quoted(c) for c in partition_by]
    gcols = list(partition_by)
    sorted_df = reliable_checkpoint(df.orderBy(*group, *order))
    pid = F.spark_partition_id()
    idx = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)
    tagged = sorted_df.withColumn("__pid", pid).withColumn("__idx", idx)
    blocks = tagged.groupBy("__pid", *group).agg(F.sum(weight).alias("__n"))
    w = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0))) \
        .select(F.col("__pid").alias("__opid"), "__before",
                *[quoted(c).alias(f"__g{i}") for i, c in enumerate(gcols)])
    local = Window.partitionBy("__pid", *group).orderBy("__idx") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumn("__local", F.sum(weight).over(local))
    cond = tagged["__pid"] == offsets["__opid"]
    for i, c in enumerate(gcols):
        cond = cond & tagged[c].eqNullSafe(offsets[f"__g{i}"])
    return tagged.join(offsets, cond, "inner") \
        .withColumn(name, F.col("__before") + F.col("__local")) \
        .drop("__pid", "__opid", "__idx", "__local", "__before",
              *[f"__g{i}" for i in range(len(gcols))])
