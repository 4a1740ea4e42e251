"""Column roles: dimension, measure or date, with an optional coordinate tag.

A role lives in the column's metadata (``{"role": ..., "geo": ...}``) so it
travels with the DataFrame and is saved with Parquet.  Columns without
metadata fall back to rules on name, type and values:

1. lower-cased name ``longitude``, ``long`` or ``lon``: dimension, geo longitude;
2. lower-cased name ``latitude`` or ``lat``: dimension, geo latitude;
3. a date or timestamp column: date;
4. a text column whose non-null values, at least one, all look like
   ``\\d{1,4}-\\d{1,2}-\\d{1,4}``: date;
5. any other text column: dimension;
6. anything else (numbers, booleans): measure.

Rule 4 looks at every row, in one aggregate pass over all text columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.text import DATE_LIKE_PATTERN, quoted

DIMENSION = "dimension"
MEASURE = "measure"
DATE = "date"
LATITUDE = "latitude"
LONGITUDE = "longitude"

LONGITUDE_NAMES = ("longitude", "long", "lon")
LATITUDE_NAMES = ("latitude", "lat")

ROLES_SCHEMA = "column string, role string, geo string"


def geo_of_name(name: str) -> str | None:
    low = name.lower()
    if low in LONGITUDE_NAMES:
        return LONGITUDE
    if low in LATITUDE_NAMES:
        return LATITUDE
    return None


def role_metadata(role: str, geo: str | None = None) -> dict:
    meta = {"role": role}
    if geo:
        meta["geo"] = geo
    return meta


def with_role(c: Column, name: str, role: str, geo: str | None = None) -> Column:
    """``c`` aliased to ``name`` with the role (and coordinate tag) in its metadata."""
    return c.alias(name, metadata=role_metadata(role, geo))


def _declared(field: T.StructField) -> tuple[str, str | None] | None:
    meta = field.metadata or {}
    if meta.get("role") in (DIMENSION, MEASURE, DATE):
        return meta["role"], meta.get("geo")
    return None


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.StringType, T.CharType, T.VarcharType))


def role_aggregates(df: DataFrame, use_metadata: bool = True) -> tuple[list[Column], dict]:
    """Aggregates that decide the value rule, and per column its ``(role, geo)`` expressions.

    The role expressions refer to the aggregates' output columns, so callers
    can compute roles and other per-column statistics in one pass.
    """
    decided: dict[str, tuple[str, str | None]] = {}
    aggs: list[Column] = []
    exprs: dict[str, tuple[Column, Column]] = {}
    for i, f in enumerate(df.schema.fields):
        if use_metadata and _declared(f):
            decided[f.name] = _declared(f)
        elif geo_of_name(f.name):
            decided[f.name] = (DIMENSION, geo_of_name(f.name))
        elif isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            decided[f.name] = (DATE, None)
        elif _is_text(f):
            flag = f"__datelike{i}"
            aggs.append(F.coalesce(F.bool_and(quoted(f.name).rlike(DATE_LIKE_PATTERN)),
                                   F.lit(False)).alias(flag))
            exprs[f.name] = (F.when(F.col(flag), F.lit(DATE)).otherwise(F.lit(DIMENSION)),
                             F.lit(None).cast("string"))
            continue
        else:
            decided[f.name] = (MEASURE, None)
        role, geo = decided[f.name]
        exprs[f.name] = (F.lit(role), F.lit(geo).cast("string"))
    return aggs, exprs


def infer_roles(df: DataFrame, use_metadata: bool = True) -> DataFrame:
    """One row per column of ``df``: ``column``, ``role`` and ``geo``.

    The value rule for text columns is decided by a single aggregate over all
    text columns, so the whole table is scanned once and only one row of flags
    reaches the next step; the result stays a lazy DataFrame.
    """
    aggs, exprs = role_aggregates(df, use_metadata)
    structs = [F.struct(F.lit(name).alias("column"), role.alias("role"), geo.alias("geo"))
               for name, (role, geo) in exprs.items()]
    if not aggs:
        return df.sparkSession.range(1).select(F.inline(F.array(*structs)))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def declared_roles(df: DataFrame) -> dict[str, str]:
    """Roles known without scanning data: metadata, names and types.

    Text columns without metadata count as dimensions here; use
    :func:`infer_roles` when the date rule on values matters.
    """
    out = {}
    for f in df.schema.fields:
        d = _declared(f) if f.metadata else None
        if d:
            out[f.name] = d[0]
        elif geo_of_name(f.name):
            out[f.name] = DIMENSION
        elif isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out[f.name] = DATE
        elif _is_text(f):
            out[f.name] = DIMENSION
        else:
            out[f.name] = MEASURE
    return out


def measures(df: DataFrame) -> list[str]:
    return [c for c, r in declared_roles(df).items() if r == MEASURE]


#: What a chart needs: dimensions, measures and dates among its columns, and whether both coordinates.
#: Coordinate columns are dimensions too.
CHART_NEEDS = {
    "bar": (1, 1, 0, False),
    "pie": (1, 1, 0, False),
    "histogram": (0, 1, 0, False),
    "box": (0, 1, 0, False),
    "scatter": (0, 2, 0, False),
    "bubble": (0, 2, 0, False),
    "histogram_2d": (0, 2, 0, False),
    "line": (0, 1, 1, False),
    "bubble_map": (3, 0, 0, True),
    "density_map": (3, 0, 0, True),
    "scatter_map": (3, 0, 0, True),
}


def possible_charts(columns: DataFrame, table: Sequence[str] = ()) -> DataFrame:
    """The charts that tables' columns allow, by their roles alone: the ``table`` columns and ``chart``.

    ``columns`` has one row for each column of a table, with its ``role`` and ``geo`` tag; ``table``
    names the columns that tell tables apart.  All tables are looked at in one grouped aggregate.
    """
    has = lambda role: F.count_if(F.col("role") == role)
    counts = columns.groupBy(*table).agg(
        has(DIMENSION).alias("__dimensions"), has(MEASURE).alias("__measures"), has(DATE).alias("__dates"),
        (F.count_if(F.col("geo") == LATITUDE) * F.count_if(F.col("geo") == LONGITUDE) > 0).alias("__placed"))
    charts = [F.when((F.col("__dimensions") >= dimensions) & (F.col("__measures") >= measures) & (F.col("__dates") >= dates)
                     & (F.col("__placed") | F.lit(not placed)), F.lit(chart))
              for chart, (dimensions, measures, dates, placed) in CHART_NEEDS.items()]
    return counts.select(*table, F.explode(F.array_compact(F.array(*charts))).alias("chart"))


def require_chart_roles(df: DataFrame, chart: str, columns: Sequence[str]) -> None:
    """Raise a ValueError unless the chosen columns of ``df`` have the roles that ``chart`` needs."""
    if chart not in CHART_NEEDS:
        raise ValueError(f"unknown chart {chart!r}; choose from {', '.join(CHART_NEEDS)}")
    found = infer_roles(df.select(*[quoted(c) for c in dict.fromkeys(columns)]))
    if possible_charts(found).where(F.col("chart") == chart).isEmpty():
        dimensions, measures, dates, placed = CHART_NEEDS[chart]
        needs = [f"{n} {what}{'s' * (n > 1)}" for n, what in ((dimensions, "dimension"), (measures, "measure"), (dates, "date")) if n]
        has = ", ".join(f"{r['column']} ({r['role']})" for r in found.collect())
        raise ValueError(f"a {chart} chart needs {' and '.join(needs)}{' with both coordinates' * placed}; got {has}")
