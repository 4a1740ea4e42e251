"""Grouped aggregates of one measure per dimension keys.

Groups with a missing key are dropped.  Values are named ``<fn>_<measure>``.
Spark aggregates partially on every partition before shuffling on the keys,
so a hot key costs one partial row per partition, not one task per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith import roles
from tablesmith.functions.text import quoted
from tablesmith.operators._common import as_list, present, require_columns

FUNCTIONS = ("sum", "avg", "min", "max", "count")


def _agg(df: DataFrame, fn: str, measure: str) -> Column:
    x = present(df, measure)
    if fn == "sum":
        return F.coalesce(F.sum(x), F.lit(0))
    if fn == "avg":
        return F.avg(x)
    if fn == "min":
        return F.min(x)
    if fn == "max":
        return F.max(x)
    if fn == "count":
        return F.count(x)
    raise ValueError(f"unknown aggregate {fn!r}; use one of {FUNCTIONS}")


def group_aggregate(df: DataFrame, keys: str | Sequence[str], measure: str,
                    fns: Sequence[str] = FUNCTIONS) -> DataFrame:
    """Aggregate ``measure`` per group of ``keys`` with each function in ``fns``.

    ``sum`` of a group without values is 0; ``avg``, ``min`` and ``max`` are
    null there; ``count`` counts present values.  NaN counts as missing.
    """
    keys = require_columns(df, as_list(keys))
    require_columns(df, [measure])
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & quoted(k).isNotNull()
    cols = []
    for fn in fns:
        cols.append(roles.with_role(_agg(df, fn, measure), f"{fn}_{measure}", roles.MEASURE))
    return df.where(not_null).groupBy(*[quoted(k) for k in keys]).agg(*cols)


def group_sum(df: DataFrame, keys, measure: str) -> DataFrame:
    return group_aggregate(df, keys, measure, ("sum",))


def group_avg(df: DataFrame, keys, measure: str) -> DataFrame:
    return group_aggregate(df, keys, measure, ("avg",))


def group_min(df: DataFrame, keys, measure: str) -> DataFrame:
    return group_aggregate(df, keys, measure, ("min",))


def group_max(df: DataFrame, keys, measure: str) -> DataFrame:
    return group_aggregate(df, keys, measure, ("max",))


def group_count(df: DataFrame, keys, measure: str) -> DataFrame:
    return group_aggregate(df, keys, measure, ("count",))
