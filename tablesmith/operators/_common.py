"""Helpers shared by operators: name checks and one-row statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.text import nan_to_null, quoted


def require_columns(df: DataFrame, cols: Iterable[str]) -> list[str]:
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")
    return cols


def as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def field(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null for floating columns."""
    c = quoted(name)
    return nan_to_null(c) if is_floating(df, name) else c


def scalar_row(stats: DataFrame) -> Column:
    """A one-row aggregate as a struct-valued scalar subquery.

    Spark runs the aggregate once (partial aggregation on every partition,
    then one tiny final step) and inlines the result as a constant in the
    consuming plan, so no join and no broadcast of the statistics is needed.
    """
    return stats.select(F.struct(*[F.col(c) for c in stats.columns]).alias("s")).scalar()


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions before CPU-heavy Python work.

    Such inputs are small in bytes, so adaptive execution would coalesce them
    into a few partitions and leave most cores idle; an explicit partition
    count is kept as given.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism * 4, 1)
    return df.repartition(n, *[quoted(c) for c in cols]) if cols else df.repartition(n)
