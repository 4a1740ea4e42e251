"""Profiling: value frequencies, distinct counts, filter choices, ranges and matches.

Frequencies of many columns are computed in one scan: the chosen columns are
unpivoted into ``(column, value)`` pairs and counted with one ``groupBy``,
which Spark pre-aggregates on every partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith import roles
from tablesmith.functions.text import nan_to_null, quoted
from tablesmith.operators._common import as_list, require_columns, scalar_row


def value_text(df: DataFrame, col: str) -> Column:
    """A cell as comparable text: strings as written, integers as digits, booleans as true/false.

    Floating values have NaN as missing and ``-0.0`` folded into ``0.0``.
    """
    c = quoted(col)
    t = df.schema[col].dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        c = nan_to_null(c)
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def unpivot_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value)`` for every non-null cell of the chosen columns."""
    cols = require_columns(df, cols)
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), value_text(df, c).alias("value")) for c in cols
    ]))
    return df.select(cells).where(F.col("value").isNotNull())


def value_frequencies(df: DataFrame, cols: str | Sequence[str] | None = None) -> DataFrame:
    """How often each distinct non-null value occurs in each column: ``column, value, count``."""
    cols = as_list(cols) or list(df.columns)
    return unpivot_cells(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def relative_frequencies(df: DataFrame, cols: str | Sequence[str] | None = None) -> DataFrame:
    """Each value's count as a percentage of the top count in its column (``pct_of_max``).

    The per-column maxima form a table with one row per column, joined back
    by broadcast; a column with many distinct values is never gathered into
    one task.
    """
    freq = value_frequencies(df, cols)
    return with_pct_of_max(freq, ["column"])


def with_pct_of_max(freq: DataFrame, group: Sequence[str]) -> DataFrame:
    tops = freq.groupBy(*group).agg(F.max("count").alias("__top"))
    return freq.join(tops, on=list(group), how="inner") \
        .withColumn("pct_of_max", (F.lit(100.0) * F.col("count") / F.col("__top"))) \
        .drop("__top")


def _per_column_table(df: DataFrame, cols: list[str], stat, name: str) -> DataFrame:
    """``stat(df, col)`` for each column in one aggregate pass, in long form, with roles."""
    sub = df.select(*[quoted(c) for c in cols])
    aggs = [stat(sub, c).alias(f"__stat{i}") for i, c in enumerate(cols)]
    structs = [F.struct(F.lit(c).alias("column"),
                        F.coalesce(F.col(f"__stat{i}"), F.lit(0)).cast("long").alias(name))
               for i, c in enumerate(cols)]
    return _with_roles(sub.agg(*aggs).select(F.inline(F.array(*structs))), sub, name)


def _with_roles(stats: DataFrame, df: DataFrame, name: str) -> DataFrame:
    r = roles.infer_roles(df).select("column", "role")
    return stats.join(F.broadcast(r), "column", "inner").select("column", "role", name)


def _normalised(df: DataFrame, col: str) -> Column:
    """A column with NaN as missing and ``-0.0`` folded into ``0.0`` for floating types."""
    c = quoted(col)
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        c = nan_to_null(c)
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def distinct_counts(df: DataFrame, cols: str | Sequence[str] | None = None,
                    with_roles: bool = True) -> DataFrame:
    """Each column's role and its number of distinct non-missing values (0 for all-null columns).

    Every column is counted on its own, so a task holds the distinct values of one column only.
    Counting all columns in one aggregate would copy each row once per column.
    """
    cols = as_list(cols) or list(df.columns)
    counts = [df.agg(F.count_distinct(_normalised(df, c)).alias("distinct_values")).select(F.lit(c).alias("column"), "distinct_values")
              for c in cols]
    out = reduce(DataFrame.unionByName, counts)
    return _with_roles(out, df.select(*[quoted(c) for c in cols]), "distinct_values") if with_roles else out


def approx_distinct_counts(df: DataFrame, cols: str | Sequence[str] | None = None,
                           lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-missing values per column in one pass (HLL sketches).

    Every partition builds a fixed-size sketch per column (``2**lg_k`` buckets,
    relative error about ``1.04 / sqrt(2**lg_k)``, 0.8% at the default), and
    the sketches merge in the final aggregate, so memory stays constant
    however large the table is.  Roles come from the same pass.
    """
    cols = as_list(cols) or list(df.columns)
    stat = lambda d, c: F.hll_sketch_estimate(F.hll_sketch_agg(value_text(d, c), lg_k))
    return _per_column_table(df, cols, stat, "approx_distinct")


def approx_top_values(df: DataFrame, cols: str | Sequence[str] | None = None, k: int = 10,
                      tracked: int = 20_000) -> DataFrame:
    """The ``k`` most frequent values per column with approximate counts, in one pass.

    Every partition keeps a sketch of at most ``tracked`` values per column, and the
    sketches are merged, so memory stays constant however large the table is.  Counts are
    exact while a column has fewer distinct values than three quarters of ``tracked``; beyond
    that, an error is at most about 3.5 / ``tracked`` of the column's cells.  Missing values
    don't count; ties go to the smaller value.
    """
    cols = as_list(cols) or [c for c in df.columns if isinstance(df.schema[c].dataType, T.StringType)]
    names = {f"__c{i}": c for i, c in enumerate(cols)}
    cells = df.select(*[value_text(df, c).alias(n) for n, c in names.items()])
    # A few more than k, so that ties at the end are settled by value.
    top = cells.agg(*[F.expr(f"approx_top_k({n}, {4 * k}, {tracked}) FILTER (WHERE {n} IS NOT NULL)").alias(n) for n in names])
    rows = top.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(n).alias("top")) for n, c in names.items()])).alias("r"))
    order = F.transform("r.top", lambda x: F.struct((-x["count"]).alias("rank"), x["item"].alias("value"), x["count"].alias("n")))
    return rows.select("r.column", F.inline(F.slice(F.sort_array(order), 1, k))) \
        .select("column", "value", F.col("n").alias("approx_count"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """A dimension's distinct non-null values, as filter choices."""
    require_columns(df, [col])
    return df.select(quoted(col)).where(quoted(col).isNotNull()).distinct()


def measure_range(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Each measure's minimum, maximum and slider step ``log2(max)`` (null unless max > 0)."""
    cols = require_columns(df, as_list(cols))
    stats = df.agg(*[
        agg for i, c in enumerate(cols)
        for agg in (F.min(_num(df, c)).alias(f"lo{i}"), F.max(_num(df, c)).alias(f"hi{i}"))
    ])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"lo{i}").alias("min_value"),
                 F.col(f"hi{i}").alias("max_value"),
                 F.when(F.col(f"hi{i}") > 0, F.log2(F.col(f"hi{i}"))).alias("step"))
        for i, c in enumerate(cols)])))


def _num(df: DataFrame, c: str) -> Column:
    x = quoted(c).cast("double")
    return nan_to_null(x)


def count_matches(df: DataFrame, text: str, cols: str | Sequence[str] | None = None) -> DataFrame:
    """Per text column, the number of cells exactly equal to ``text`` (0 when none)."""
    cols = as_list(cols) or [c for c in df.columns if isinstance(df.schema[c].dataType, T.StringType)]
    counts = df.agg(*[F.count_if(quoted(c) == F.lit(text)).alias(f"m{i}") for i, c in enumerate(cols)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("long").alias("matches"))
        for i, c in enumerate(cols)])))


def add_match_counts(df: DataFrame, text: str, cols: str | Sequence[str]) -> DataFrame:
    """Add ``counted_<col>``: the column's number of cells equal to ``text``, on every row."""
    cols = require_columns(df, as_list(cols))
    s = scalar_row(df.agg(*[F.count_if(quoted(c) == F.lit(text)).alias(f"m{i}") for i, c in enumerate(cols)]))
    return df.withColumns({f"counted_{c}": s[f"m{i}"] for i, c in enumerate(cols)})
