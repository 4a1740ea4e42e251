"""Missing values: drop rows or fill measures with a constant, the mean or the mode.

NaN counts as missing throughout.  Fill statistics are one-row aggregates that
Spark evaluates once (partial aggregation on every partition) and inlines as
constants, so filling never shuffles the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith import roles
from tablesmith.operators._common import as_list, present, require_columns, scalar_row


def drop_nulls(df: DataFrame, cols: str | Sequence[str] | None = None) -> DataFrame:
    """Remove rows missing a value (null, or NaN in a floating column) in any chosen column.

    Empty or blank text is a value, not a missing one.  All columns by default.
    """
    cols = require_columns(df, as_list(cols)) if cols else list(df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(df, c).isNotNull()
    return df.where(cond)


def _measure_cols(df: DataFrame, cols) -> list[str]:
    cols = require_columns(df, as_list(cols)) if cols else roles.measures(df)
    kinds = roles.declared_roles(df)
    bad = [c for c in cols if kinds[c] != roles.MEASURE]
    if bad:
        raise ValueError(f"only measures can be filled: {bad}")
    return cols


def fill_constant(df: DataFrame, value: float, cols: str | Sequence[str] | None = None) -> DataFrame:
    """Fill missing measure cells with ``value``; text columns are never filled.

    The column type widens only when needed: an integer value keeps long
    columns long, a fractional value makes them double.
    """
    cols = _measure_cols(df, cols)
    return df.withColumns({
        c: F.coalesce(present(df, c), F.lit(value)).alias(c, metadata=df.schema[c].metadata)
        for c in cols
    })


def fill_mean(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Fill missing measure cells with the column's mean over the whole table (doubles)."""
    cols = _measure_cols(df, cols)
    s = scalar_row(df.agg(*[F.avg(present(df, c)).alias(f"m{k}") for k, c in enumerate(cols)]))
    return df.withColumns({
        c: F.coalesce(present(df, c).cast("double"), s[f"m{k}"]).alias(c, metadata=df.schema[c].metadata)
        for k, c in enumerate(cols)
    })


def column_mode(df: DataFrame, col: str) -> DataFrame:
    """One row holding the most frequent non-missing value of ``col``; ties go to the lowest.

    Counting is a distributed ``groupBy`` with map-side partial counts; the
    winner is a global ``min`` over ``(-count, value)``, so no single task ever
    holds all distinct values.
    """
    x = present(df, col)
    counts = df.select(x.alias("v")).where(F.col("v").isNotNull()).groupBy("v").count()
    return counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("v").alias("v"))).alias("best")) \
        .select(F.col("best.v").alias("mode"))


def fill_mode(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Fill missing measure cells with the column's mode (lowest value among ties); types kept."""
    cols = _measure_cols(df, cols)
    out = {}
    for c in cols:
        mode = column_mode(df, c).scalar()
        out[c] = F.coalesce(present(df, c), mode.cast(df.schema[c].dataType)).alias(
            c, metadata=df.schema[c].metadata)
    return df.withColumns(out)
