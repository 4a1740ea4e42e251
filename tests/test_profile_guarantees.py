"""Approximate profiles keep their stated error bounds against exact counts at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesmith.operators import profile
from tablesmith.plans import observations as obs


def test_top_values_keep_their_guarantees_with_a_small_sketch(spark, sf001):
    df = obs.observations(spark, sf001)
    n = df.count()
    got = {(r["column"], r["value"]): r["approx_count"]
           for r in profile.approx_top_values(df, obs.TEXT_COLUMNS, tracked=8000).collect()}
    ranked = profile.value_frequencies(df, obs.TEXT_COLUMNS).withColumn(
        "r", F.row_number().over(Window.partitionBy("column").orderBy(F.col("count").desc()))).collect()
    true = {(r["column"], r["value"]): r["count"] for r in ranked}
    tenth = {r["column"]: r["count"] for r in ranked if r.r == 10}
    for key, count in got.items():
        assert abs(count - true[key]) <= 0.001 * n
    for r in ranked:
        if r["count"] > tenth.get(r["column"], 0) + 0.002 * n:
            assert (r["column"], r["value"]) in got
    assert all(sum(1 for c, _ in got if c == col) <= 10 for col in obs.TEXT_COLUMNS)


def test_approx_distinct_within_five_percent(spark, sf001):
    df = obs.observations(spark, sf001)
    exact = {r["column"]: r["distinct_values"] for r in profile.distinct_counts(df).collect()}
    approx = {r["column"]: r["approx_distinct"] for r in profile.approx_distinct_counts(df).collect()}
    for col, want in exact.items():
        assert abs(approx[col] - want) <= math.ceil(0.05 * want)


def test_partitioning_changes_no_result(spark, sf001):
    from tablesmith.operators import charts

    df = obs.observations(spark, sf001)
    jobs = [
        lambda d: charts.bar_data(d, "source", "amount", color="sector"),
        lambda d: profile.value_frequencies(d, ["source", "country", "year"]),
        lambda d: charts.box_stats(d, "amount", dim="source"),
        lambda d: charts.histogram(d, "weight"),
    ]
    def key(row):
        # Order by the non-floating columns (the group keys); sums may differ in the last bits.
        return tuple((v is None, str(v)) for v in row if not isinstance(v, float))

    for job in jobs:
        one = sorted((tuple(r) for r in job(df.repartition(1)).collect()), key=key)
        many = sorted((tuple(r) for r in job(df.repartition(7, "obs_id")).collect()), key=key)
        assert len(one) == len(many)
        for a, b in zip(one, many):
            for x, y in zip(a, b):
                assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x)))


def test_distinct_counts_never_copy_rows_for_each_column(spark):
    df = spark.createDataFrame([(1, 0.0, "a"), (2, -0.0, "A"), (3, float("nan"), None)], "id long, x double, t string")
    counted = profile.distinct_counts(df)
    assert {r.column: r.distinct_values for r in counted.collect()} == {"id": 3, "x": 1, "t": 2}
    assert "Expand" not in counted._jdf.queryExecution().optimizedPlan().toString()
