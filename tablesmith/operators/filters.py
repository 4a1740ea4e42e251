"""Row filters.  Each returns ``df.where(...)`` so Catalyst can push it into the scan.

Predicates are ``(column, op, value)`` triples or Spark ``Column`` conditions.
Only the not-equal comparison keeps missing values; every other comparison,
pattern or range test drops them.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.text import iso_date, nan_to_null, quoted
from tablesmith.operators._common import is_floating, require_columns

_OPS = {
    "eq": "eq", "=": "eq", "==": "eq",
    "ne": "ne", "!=": "ne", "<>": "ne",
    "lt": "lt", "<": "lt",
    "le": "le", "<=": "le",
    "gt": "gt", ">": "gt",
    "ge": "ge", ">=": "ge",
    "contains": "contains", "prefix": "prefix", "datestartswith": "prefix",
}


def _value_col(df: DataFrame, col: str) -> Column:
    return nan_to_null(quoted(col)) if is_floating(df, col) else quoted(col)


def compare(df: DataFrame, col: str, op: str, value) -> Column:
    """The condition for one ``(column, op, value)`` clause."""
    require_columns(df, [col])
    kind = _OPS.get(op)
    if kind is None:
        raise ValueError(f"unknown operator {op!r}")
    c = _value_col(df, col)
    v = F.lit(value)
    if kind in ("eq", "lt", "le", "gt", "ge"):
        # Compare the raw column so Parquet can use the predicate; NaN (missing) is excluded apart.
        raw = quoted(col)
        cond = {"eq": raw == v, "lt": raw < v, "le": raw <= v, "gt": raw > v, "ge": raw >= v}[kind]
        return cond & ~F.isnan(raw) if is_floating(df, col) else cond
    if kind == "ne":
        return ~c.eqNullSafe(v)
    if kind == "contains":
        return F.coalesce(c.cast("string").rlike(str(value)), F.lit(False))
    return F.coalesce(c.cast("string").startswith(str(value)), F.lit(False))


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Compare with a literal by eq, ne, lt, le, gt, ge (or = != < <= > >=)."""
    return df.where(compare(df, col, op, value))


def filter_contains(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows whose text matches a case-sensitive regular expression anywhere (Java syntax)."""
    return df.where(compare(df, col, "contains", pattern))


def filter_date_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows whose date text, as written, starts with ``prefix`` (such as ``2020-03``).

    On a real date column the prefix becomes a half-open range, which the
    Parquet reader can use to skip row groups.
    """
    require_columns(df, [col])
    t = df.schema[col].dataType
    if isinstance(t, T.DateType) and len(prefix) in (4, 7, 10):
        parts = [int(p) for p in prefix.split("-")]
        y, m, d = (parts + [1, 1])[:3]
        lo = F.make_date(F.lit(y), F.lit(m), F.lit(d))
        step = {4: "1 year", 7: "1 month", 10: "1 day"}[len(prefix)]
        return df.where((quoted(col) >= lo) & (quoted(col) < lo + F.expr(f"interval {step}")))
    return df.where(compare(df, col, "prefix", prefix))


def filter_all(df: DataFrame, predicates: Iterable) -> DataFrame:
    """AND together clauses (triples or Columns); an empty list returns ``df``."""
    cond = None
    for p in predicates:
        c = p if isinstance(p, Column) else compare(df, *p)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def filter_in(df: DataFrame, col: str, values: Sequence | DataFrame) -> DataFrame:
    """Keep rows whose value is among the chosen ones; nothing chosen keeps all rows.

    ``values`` may be a DataFrame of one column, applied as a left semi join.
    """
    require_columns(df, [col])
    if isinstance(values, DataFrame):
        key = values.columns[0]
        return df.join(values.select(F.col(key).alias("__v")).distinct(),
                       quoted(col) == F.col("__v"), "left_semi")
    values = list(values)
    if not values:
        return df
    return df.where(quoted(col).isin(values))


def filter_dates(df: DataFrame, col: str, dates: Sequence[str]) -> DataFrame:
    """Keep rows whose date equals one of the chosen ``yyyy-MM-dd`` dates.

    A text column is read as a date only when it is exactly ``yyyy-MM-dd`` and
    a real day; other spellings and junk never match.
    """
    require_columns(df, [col])
    dates = list(dates)
    if not dates:
        return df
    t = df.schema[col].dataType
    if isinstance(t, T.StringType):
        d = iso_date(quoted(col))
    else:
        d = F.to_date(quoted(col))
    return df.where(d.isin([datetime.date.fromisoformat(x) for x in dates]))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= value <= hi``; null and NaN are dropped."""
    require_columns(df, [col])
    raw = quoted(col)
    cond = (raw >= F.lit(lo)) & (raw <= F.lit(hi))
    return df.where(cond & ~F.isnan(raw) if is_floating(df, col) else cond)
