"""The tables behind charts: bars, pies, histograms, box plots, lines, scatters and bubbles.

Each function computes the data a chart draws, as a Spark job, instead of
handing raw rows to a plotting library.  NaN counts as missing everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import iso_date, quoted
from tablesmith.operators._common import as_list, present, require_columns, scalar_row
from tablesmith.operators.ordering import running_total, with_position
from tablesmith.storage import reliable_checkpoint


def _num(df: DataFrame, c: str) -> Column:
    return present(df, c)


def bar_data(df: DataFrame, dim: str, measure: str, color: str | None = None,
             with_count: bool = False) -> DataFrame:
    """Stacked bars: per dimension (and colour) value, the total and its positive and negative parts.

    A null key is a group of its own.  Sums are 0 when there is nothing to sum.
    ``with_count`` adds ``n_rows``, the rows in each bar.
    """
    keys = [dim] + ([color] if color else [])
    require_columns(df, keys + [measure])
    x = _num(df, measure)
    return df.groupBy(*[quoted(k) for k in keys]).agg(
        F.coalesce(F.sum(x), F.lit(0)).cast("double").alias("total"),
        F.coalesce(F.sum(F.when(x > 0, x)), F.lit(0)).cast("double").alias("positive"),
        F.coalesce(F.sum(F.when(x < 0, x)), F.lit(0)).cast("double").alias("negative"),
        *([F.count(F.lit(1)).alias("n_rows")] if with_count else []),
    )


def pie_data(df: DataFrame, dim: str, measure: str) -> DataFrame:
    """Pie slices: the non-negative measure summed per label and its share of the whole.

    Negative, null and NaN values are left out.  The share is null when the
    whole is 0.  The grand total is a scalar subquery, evaluated once.
    """
    require_columns(df, [dim, measure])
    x = _num(df, measure)
    kept = df.select(quoted(dim).alias(dim), x.alias("__x")).where(F.col("__x") >= 0)
    totals = kept.groupBy(quoted(dim)).agg(F.sum("__x").cast("double").alias("total"))
    whole = kept.agg(F.sum("__x").cast("double").alias("w")).scalar()
    return totals.withColumn("share", F.try_divide(F.col("total"), whole))


def _bin_of(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin k holds ``lo + (k-1) * width <= x < lo + k * width``, decided on those very edges.

    The quotient can land one bin off when ``x`` sits on an edge, so it is
    checked against the computed edges; values at the maximum go to the last bin.
    """
    raw = F.floor(F.try_divide(x - lo, width)).cast("int") + 1
    fixed = (F.when(x < lo + (raw - 1) * width, raw - 1)
             .when(x >= lo + raw * width, raw + 1)
             .otherwise(raw))
    return F.when(width == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))


def histogram(df: DataFrame, measure: str, bins: int = 20) -> DataFrame:
    """Counts of a measure in ``bins`` equal-width bins between its minimum and maximum.

    Bin k spans ``[min + (k-1)w, min + kw)``; the maximum falls in the last bin,
    and a constant measure lands in bin 1.  Empty bins are listed with count 0.
    No rows when the measure has no values.
    """
    require_columns(df, [measure])
    x = _num(df, measure).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    s = scalar_row(vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    lo, width = s["lo"], (s["hi"] - s["lo"]) / F.lit(float(bins))
    counts = vals.groupBy(_bin_of(F.col("x"), lo, width, bins).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    grid = vals.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0) \
        .select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def histogram_fixed_width(df: DataFrame, measure: str, width: float) -> DataFrame:
    """Counts of a measure in bins that start at the multiples of ``width``: ``bin_lo, bin_hi, count``.

    A value on an edge belongs to the bin it begins.  Infinite values are left out, and empty bins aren't listed.
    """
    require_columns(df, [measure])
    if not width > 0:
        raise ValueError("width must be positive")
    x = _num(df, measure).cast("double")
    lo = (F.floor(x / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return df.where(F.abs(x) < float("inf")).groupBy(lo.alias("bin_lo")).agg(F.count(F.lit(1)).alias("count")) \
        .select("bin_lo", (F.col("bin_lo") + float(width)).alias("bin_hi"), "count")


def histogram_2d(df: DataFrame, x: str, y: str, bins: tuple[int, int] = (20, 20)) -> DataFrame:
    """Counts per non-empty cell of an equal-width grid over two measures."""
    require_columns(df, [x, y])
    pts = df.select(_num(df, x).cast("double").alias("x"), _num(df, y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    s = scalar_row(pts.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                           F.min("y").alias("ylo"), F.max("y").alias("yhi")))
    xw = (s["xhi"] - s["xlo"]) / F.lit(float(bins[0]))
    yw = (s["yhi"] - s["ylo"]) / F.lit(float(bins[1]))
    return pts.groupBy(
        _bin_of(F.col("x"), s["xlo"], xw, bins[0]).alias("x_bin"),
        _bin_of(F.col("y"), s["ylo"], yw, bins[1]).alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("count"))


def _values(df: DataFrame, measure: str, group: Sequence[str]) -> DataFrame:
    return df.select(*[quoted(g) for g in group], _num(df, measure).cast("double").alias("v")) \
        .where(F.col("v").isNotNull())


def _hazen_ranks(n: Column, p: float) -> tuple[Column, Column, Column]:
    h = F.least(F.greatest(F.lit(p) * n - F.lit(0.5), F.lit(0.0)), n - F.lit(1.0))
    return h, F.floor(h).cast("long"), F.ceil(h).cast("long")


def quartiles(df: DataFrame, measure: str, group: Sequence[str] = ()) -> DataFrame:
    """Exact quartiles per group by the Hazen rule (position ``p*n - 0.5``, linear interpolation).

    Values are first reduced to ``(group, value, count)``; the rank of each
    distinct value comes from a distributed running total, and the values at
    the six needed ranks are picked out by one grouped aggregate.
    """
    group = as_list(group)
    counts = _values(df, measure, group).groupBy(*[quoted(g) for g in group], "v") \
        .agg(F.count(F.lit(1)).alias("count"))
    cum = running_total(counts, [F.col("v").asc()], group, "count", "cum")
    sizes = counts.groupBy(*[quoted(g) for g in group]).agg(F.sum("count").alias("n"))
    ranked = _join_groups(cum, sizes, group) if group else \
        cum.withColumn("n", sizes.scalar())
    ranked = ranked.withColumn("__start", F.col("cum") - F.col("count"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__start") <= rank) & (rank < F.col("cum")), F.col("v")))

    aggs = [F.first("n").alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h, lo, hi = _hazen_ranks(F.col("n").cast("double"), p)
        aggs += [at(lo).alias(f"__{name}_lo"), at(hi).alias(f"__{name}_hi"),
                 F.first(h - F.floor(h)).alias(f"__{name}_f")]
    q = ranked.groupBy(*[quoted(g) for g in group]).agg(*aggs)
    out = [quoted(g) for g in group] + [F.col("n").cast("long").alias("n")]
    for name in ("q1", "median", "q3"):
        lo, hi, f = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_f")
        out.append((lo + f * (hi - lo)).alias(name))
    return q.select(*out)


def quartiles_bracketed(df: DataFrame, measure: str, group: Sequence[str] = (),
                        accuracy: int = 10000) -> DataFrame | None:
    """Exact Hazen quartiles without sorting the table, or None when a bracket misses.

    1. ``percentile_approx`` per group (a fixed-size sketch, rank error about
       ``n / accuracy``) gives, around each of the three target positions, a
       lower and an upper value that should enclose it.
    2. One grouped pass counts the values below each lower value and counts
       each distinct value inside each bracket (ties collapse into one row).
    3. Running counts over the few distinct values of each bracket locate the
       values at the needed ranks exactly.

    Every bracket is checked to contain its ranks; if one does not, None is
    returned and the caller uses the sort-based method.  ``group`` must name
    at least one column.
    """
    group = as_list(group)
    if not group:
        raise ValueError("bracketed quartiles need group columns")
    g = [quoted(c) for c in group]
    vals = _values(df, measure, group)
    slack = 2.0 / accuracy
    probes = []
    for p in (0.25, 0.5, 0.75):
        probes += [max(p - slack, 0.0), min(p + slack, 1.0)]
    sketch = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("v", probes, accuracy).alias("__b"))
    names = ("q1", "median", "q3")
    targets = sketch
    for i, (name, p) in enumerate(zip(names, (0.25, 0.5, 0.75))):
        h, lo, hi = _hazen_ranks(F.col("n").cast("double"), p)
        targets = targets.withColumns({f"__{name}_lo": F.col("__b")[2 * i], f"__{name}_hi": F.col("__b")[2 * i + 1],
                                       f"__{name}_rlo": lo, f"__{name}_rhi": hi, f"__{name}_f": h - F.floor(h)})
    # One row per group: saved once so the data pass behind it is not repeated.
    targets = reliable_checkpoint(targets.drop("__b"))
    joined = _join_groups(vals, targets, group)
    below = joined.groupBy(*g).agg(*[
        F.count_if(F.col("v") < F.col(f"__{name}_lo")).alias(f"__{name}_below") for name in names])
    inside = joined.select(*g, "v", F.explode(F.array(*[
        F.when((F.col("v") >= F.col(f"__{name}_lo")) & (F.col("v") <= F.col(f"__{name}_hi")), F.lit(name))
        for name in names])).alias("__t")).where(F.col("__t").isNotNull()) \
        .groupBy(*g, "__t", "v").agg(F.count(F.lit(1)).alias("count"))
    # A bracket's values grow with its group, so they are counted up by many tasks too.
    inside = running_total(inside, [F.col("v").asc()], [*group, "__t"], "count", "__cum")
    info = _join_groups(targets, below, group)
    ranked = _join_groups(inside, info, group)
    aggs, checks = [F.first("n").alias("n")], []
    for name in names:
        base = F.col(f"__{name}_below")
        start, end = base + F.col("__cum") - F.col("count"), base + F.col("__cum")
        in_row = lambda r: (start <= r) & (r < end)
        aggs += [F.max(F.when((F.col("__t") == name) & in_row(F.col(f"__{name}_rlo")), F.col("v"))).alias(f"__{name}_vlo"),
                 F.max(F.when((F.col("__t") == name) & in_row(F.col(f"__{name}_rhi")), F.col("v"))).alias(f"__{name}_vhi"),
                 F.first(f"__{name}_f").alias(f"__{name}_f")]
    q = ranked.groupBy(*g).agg(*aggs)
    out = [*g, F.col("n").cast("long").alias("n")]
    for name in names:
        lo, hi, f = F.col(f"__{name}_vlo"), F.col(f"__{name}_vhi"), F.col(f"__{name}_f")
        out.append((lo + f * (hi - lo)).alias(name))
        checks.append(lo.isNull() | hi.isNull())
    result = reliable_checkpoint(q.select(*out, F.greatest(*checks).alias("__miss")))
    n_groups = targets.count()
    found = result.where(~F.col("__miss")).count()
    if found != n_groups:
        return None
    return result.drop("__miss")


def _join_groups(left: DataFrame, right: DataFrame, group: Sequence[str]) -> DataFrame:
    """Inner join on the group columns in which null is a group like any other."""
    names = {g: f"__group_{i}" for i, g in enumerate(group)}
    renamed = right.withColumnsRenamed(names)
    same = [quoted(g).eqNullSafe(F.col(n)) for g, n in names.items()]
    return left.join(renamed, same, "inner").drop(*names.values())


def _whiskers(values: DataFrame, stats: DataFrame, group: Sequence[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - F.lit(1.5) * iqr
    high_fence = F.col("q3") + F.lit(1.5) * iqr
    joined = _join_groups(values, stats, group) if group else \
        values.withColumns({c: v for c, v in _scalar_cols(stats).items()})
    w = joined.groupBy(*[quoted(g) for g in group]).agg(
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("upper_whisker"))
    return _join_groups(stats, w, group) if group else \
        stats.withColumns({c: v for c, v in _scalar_cols(w).items()})


def _scalar_cols(one_row: DataFrame) -> dict[str, Column]:
    s = scalar_row(one_row)
    return {c: s[c] for c in one_row.columns}


def box_stats(df: DataFrame, measure: str, dim: str | None = None, color: str | None = None,
              method: str = "hazen", accuracy: int = 10000) -> DataFrame:
    """Box plot statistics per group: n, quartiles and whiskers at the furthest values within 1.5 IQR.

    ``method="hazen"`` is exact; ``method="approx"`` uses ``percentile_approx``
    (rank error about ``n / accuracy``) for groups with very many distinct values.
    Whiskers are always actual values of the group.
    """
    group = [g for g in (dim, color) if g]
    require_columns(df, group + [measure])
    if method == "hazen":
        bracketed = quartiles_bracketed(df, measure, group, accuracy) if group else None
        stats = bracketed if bracketed is not None else quartiles(df, measure, group)
    elif method == "approx":
        stats = approx_quartiles(df, measure, group, accuracy)
    else:
        raise ValueError("method must be 'hazen' or 'approx'")
    return _whiskers(_values(df, measure, group), stats, group)


def approx_quartiles(df: DataFrame, measure: str, group: Sequence[str] = (),
                     accuracy: int = 10000) -> DataFrame:
    vals = _values(df, measure, group)
    q = vals.groupBy(*[quoted(g) for g in group]).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("__q"))
    return q.select(*[quoted(g) for g in group], F.col("n").cast("long").alias("n"),
                    F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                    F.col("__q")[2].alias("q3"))


def box_outliers(df: DataFrame, measure: str, dim: str | None = None, color: str | None = None,
                 keep: Sequence[str] = (), method: str = "hazen") -> DataFrame:
    """The rows beyond their group's whiskers, which a box plot draws as points."""
    group = [g for g in (dim, color) if g]
    stats = box_stats(df, measure, dim, color, method=method)
    rows = df.select(*[quoted(c) for c in dict.fromkeys(list(keep) + group)],
                     _num(df, measure).cast("double").alias("__v")) \
        .where(F.col("__v").isNotNull())
    fences = stats.select(*[quoted(g) for g in group], "lower_whisker", "upper_whisker")
    joined = _join_groups(rows, fences, group) if group else \
        rows.withColumns(_scalar_cols(fences))
    return joined.where((F.col("__v") < F.col("lower_whisker")) | (F.col("__v") > F.col("upper_whisker"))) \
        .drop("lower_whisker", "upper_whisker", "__v")


def line_data(df: DataFrame, date: str, measure: str, color: str | None = None,
              detail: Sequence[str] = (), tie: str | None = None) -> DataFrame:
    """Points of a line chart: raw rows in date order, one line per colour, no aggregation.

    Text dates count only when exactly ``yyyy-MM-dd``.  ``seq`` is the 1-based
    position within the colour group by date (then ``tie``), numbered by a
    distributed running count rather than one task per line.
    """
    require_columns(df, [date, measure] + ([color] if color else []) + list(detail))
    d = iso_date(quoted(date)) if df.schema[date].dataType.typeName() == "string" else F.to_date(quoted(date))
    keep = list(dict.fromkeys(([color] if color else []) + list(detail) + ([tie] if tie else [])))
    rows = df.select(*[quoted(c) for c in keep], d.alias("period_date"), quoted(measure).alias(measure)) \
        .where(F.col("period_date").isNotNull())
    order = [F.col("period_date").asc()] + ([quoted(tie).asc()] if tie else [])
    return with_position(rows, order, [color] if color else [], "seq")


def marker_size(size: Column, max_size: Column, size_max: float = 20.0) -> Column:
    """Marker diameter with area proportional to ``size``: ``size_max * sqrt(size / max)``."""
    return F.when((size >= 0) & (max_size > 0), F.lit(size_max) * F.sqrt(size / max_size))


def scatter_data(df: DataFrame, x: str, y: str, size: str | None = None, color: str | None = None,
                 size_max: float = 20.0, detail: Sequence[str] = ()) -> DataFrame:
    """Points of a scatter chart; rows missing x or y are left out.

    ``marker`` is proportional in area to ``size``, scaled by the largest size
    among the plotted rows (a scalar subquery, evaluated once).
    """
    require_columns(df, [x, y] + ([size] if size else []) + ([color] if color else []))
    keep = list(dict.fromkeys(list(detail) + [x, y] + ([color] if color else [])))
    pts = df.where(_num(df, x).isNotNull() & _num(df, y).isNotNull())
    cols = [quoted(c) for c in keep]
    if size:
        s = _num(df, size).cast("double")
        biggest = pts.agg(F.max(s).alias("m")).scalar()
        cols.append(marker_size(s, biggest, size_max).alias("marker"))
    return pts.select(*cols)


def bubble_data(df: DataFrame, label: str, x: str, y: str, size: str,
                period: str | None = None) -> DataFrame:
    """Bubbles: two measures and a size summed per label (and period), with the row count."""
    keys = [label] + ([period] if period else [])
    require_columns(df, keys + [x, y, size])
    return df.groupBy(*[quoted(k) for k in keys]).agg(
        F.coalesce(F.sum(_num(df, x)), F.lit(0)).alias(f"sum_{x}"),
        F.coalesce(F.sum(_num(df, y)), F.lit(0)).alias(f"sum_{y}"),
        F.coalesce(F.sum(_num(df, size)), F.lit(0)).alias(f"sum_{size}"),
        F.count(F.lit(1)).alias("n_rows"),
    )
