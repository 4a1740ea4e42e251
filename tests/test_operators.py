"""Edge cases of the operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

from pyspark.sql import functions as F

from tablesmith import roles
from tablesmith.operators import aggregates, charts, filters, forecast, missing, ordering, profile


def test_roles_use_every_row(spark):
    df = spark.createDataFrame(
        [("2021-04-02", "555-123-4567", None, 1.0), ("2021-04-03", "x", "x", 2.0)],
        "d string, phone string, late string, LON double")
    got = {r["column"]: (r["role"], r["geo"]) for r in roles.infer_roles(df).collect()}
    assert got == {"d": ("date", None), "phone": ("dimension", None),
                   "late": ("dimension", None), "LON": ("dimension", "longitude")}


def test_fill_constant_widens_only_when_needed(spark):
    df = spark.createDataFrame([(1,), (None,)], "x long")
    assert [r.x for r in missing.fill_constant(df, 1.5, ["x"]).collect()] == [1.0, 1.5]
    assert dict(missing.fill_constant(df, 0, ["x"]).dtypes)["x"] == "bigint"


def test_fill_mean_and_mode(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,)], "x double")
    assert [r.x for r in missing.fill_mean(df, ["x"]).collect()] == [1.0, 1.5, 2.0]
    df = spark.createDataFrame([(3,), (3,), (1,), (1,), (None,)], "x long")
    assert [r.x for r in missing.fill_mode(df, ["x"]).collect()] == [3, 3, 1, 1, 1]


def test_not_equal_keeps_nulls(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "x long")
    assert sorted(r.x or -1 for r in filters.filter_compare(df, "x", "ne", 1).collect()) == [-1, 2]


def test_nan_is_missing_in_filters(spark):
    df = spark.createDataFrame([(float("nan"),), (5.0,), (None,)], "x double")
    assert [r.x for r in filters.filter_range(df, "x", 0, 10).collect()] == [5.0]
    assert filters.filter_compare(df, "x", "gt", 1).count() == 1


def test_sort_puts_missing_last_both_ways(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "x long")
    assert [r.x for r in ordering.sort_rows(df, [("x", "asc")]).collect()] == [1, 2, None]
    assert [r.x for r in ordering.sort_rows(df, [("x", "desc")]).collect()] == [2, 1, None]


def test_positions_survive_repartitioning(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), (F.col("id") * 37 % 1000).alias("v"))
    for parts in (1, 5, 13):
        ranked = ordering.with_position(df.repartition(parts), [F.col("v")], ["g"], "pos")
        rows = ranked.collect()
        by_group = {}
        for r in rows:
            by_group.setdefault(r.g, []).append((r.v, r.pos))
        for items in by_group.values():
            items.sort()
            assert [p for _, p in items] == list(range(1, len(items) + 1))


def test_group_sum_of_no_values_is_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 9)], "k string, m long")
    got = {r.k: r.sum_m for r in aggregates.group_sum(df, "k", "m").collect()}
    assert got == {"a": 3, "b": 0}


def test_relative_frequencies_are_shares_of_the_top_count(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",)], "c string")
    got = {r.value: r.pct_of_max for r in profile.relative_frequencies(df, ["c"]).collect()}
    assert got == {"x": 50.0, "y": 100.0}


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    got = [(r.bin, r["count"]) for r in charts.histogram(df, "x", bins=2).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 2)]


def test_box_stats_hazen(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "x double")
    s = charts.box_stats(df, "x").first()
    assert (s.q1, s.median, s.q3, s.lower_whisker, s.upper_whisker) == (2.0, 3.5, 5.0, 1.0, 5.0)
    out = charts.box_outliers(df, "x", keep=["x"]).collect()
    assert [r.x for r in out] == [100.0]


def test_seasonal_difference_and_inverse(spark):
    days = [datetime.date(2024, 1, d) for d in range(1, 5)]
    hist = spark.createDataFrame([("s", d, float(v)) for d, v in zip(days, (10, 20, 15, 26))],
                                 "k string, day date, total double")
    diffs = [r.diff for r in forecast.seasonal_difference(hist, "k", interval=2).orderBy("day").collect()]
    assert diffs == [5.0, 6.0]
    pred = spark.createDataFrame([("s", h, float(h)) for h in range(1, 6)], "k string, step int, yhat double")
    got = [r.value for r in forecast.inverse_difference(hist, pred, "k", interval=2).orderBy("step").collect()]
    assert got == [16.0, 28.0, 19.0, 32.0, 24.0]


def test_future_dates_cross_leap_day(spark):
    df = spark.createDataFrame([("s", datetime.date(2024, 2, 28))], "k string, day date")
    got = [r.day for r in forecast.future_dates(df, "k", steps=2).orderBy("step").collect()]
    assert got == [datetime.date(2024, 2, 29), datetime.date(2024, 3, 1)]


def test_empty_frames_and_odd_names(spark):
    df = spark.createDataFrame([], "`a.b` string, `c d` double")
    assert profile.value_frequencies(df).count() == 0
    assert charts.histogram(df, "c d").count() == 0
    assert missing.drop_nulls(df).count() == 0
    df = spark.createDataFrame([("x", None), (None, None)], "`a.b` string, `c d` double")
    got = {r["column"]: r.distinct_values for r in profile.distinct_counts(df).collect()}
    assert got == {"a.b": 1, "c d": 0}


def test_fill_gaps_counts_calendar_days(spark):
    rows = [("s", datetime.date(2024, 1, 1), 1.0), ("s", datetime.date(2024, 1, 3), 3.0)]
    df = spark.createDataFrame(rows, "k string, day date, total double")
    filled = forecast.fill_missing_days(df, "k").orderBy("day").collect()
    assert [(r.day.day, r.total) for r in filled] == [(1, 1.0), (2, 0.0), (3, 3.0)]


def _hazen(values, p):
    xs = sorted(values)
    n = len(xs)
    h = min(max(p * n - 0.5, 0.0), n - 1.0)
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_bracketed_quartiles_are_exact(spark):
    import random
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(6000)]  # many ties
    rows += [("wide", rng.gauss(0, 100)) for _ in range(3000)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = charts.quartiles_bracketed(df, "x", ["g"], accuracy=100)
    assert got is not None
    by_group = {}
    for g, x in rows:
        by_group.setdefault(g, []).append(x)
    for r in got.collect():
        want = [_hazen(by_group[r.g], p) for p in (0.25, 0.5, 0.75)]
        assert r.n == len(by_group[r.g])
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip((r.q1, r.median, r.q3), want))


def test_box_plots_keep_the_group_without_a_name(spark):
    rows = [(g, float(v)) for g in ("a", None) for v in [*range(1, 10), 100]]
    df = spark.createDataFrame(rows, "sector string, amount double")
    for method in ("hazen", "approx"):
        stats = {r.sector: r for r in charts.box_stats(df, "amount", "sector", method=method).collect()}
        assert set(stats) == {"a", None}
        assert (stats[None].n, stats[None].lower_whisker, stats[None].upper_whisker) == (10, 1.0, 9.0)
    assert stats[None][1:] == stats["a"][1:]
    assert sorted(str(r.sector) for r in charts.box_outliers(df, "amount", "sector").collect()) == ["None", "a"]
