"""Charts with a colour group, fixed-width bins and map shapes, against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tablesmith.operators import charts
from tablesmith.plans import observations as obs
from tablesmith.tables import load


def test_fixed_width_bins_start_at_multiples(spark):
    values = [0.0, 99.99, 100.0, -0.01, -100.0, None, float("nan"), float("inf"), float("-inf"), 100.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted(map(tuple, charts.histogram_fixed_width(df, "x", 100).collect()))
    assert got == [(-100.0, 0.0, 2), (0.0, 100.0, 2), (100.0, 200.0, 2)]


def test_fixed_width_bins_count_every_amount(spark, sf001):
    amounts = [r.amount for r in load(spark, sf001, "observations").select("amount").collect()]
    want = Counter(math.floor(a / 100) * 100.0 for a in amounts if a is not None and math.isfinite(a))
    assert {r.bin_lo: r["count"] for r in obs.amount_histogram_fixed_width(spark, sf001).collect()} == want


def test_boxes_by_source_and_sector(spark, sf001):
    groups = defaultdict(list)
    for r in load(spark, sf001, "observations").select("source", "sector", "amount").collect():
        if r.amount is not None and not math.isnan(r.amount):
            groups[r.source, r.sector].append(r.amount)

    def quartile(v, p):
        h = min(max(p * len(v) - 0.5, 0), len(v) - 1)
        low, high = v[math.floor(h)], v[math.ceil(h)]
        return low + (h - math.floor(h)) * (high - low)

    got = {(r.source, r.sector): r for r in obs.amount_box_stats_by_sector(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    assert any(sector is None for _, sector in groups)
    for key, values in groups.items():
        v = sorted(values)
        q1, q2, q3 = (quartile(v, p) for p in (0.25, 0.5, 0.75))
        reach = 1.5 * (q3 - q1)
        want = (len(v), q1, q2, q3, min(x for x in v if x >= q1 - reach), max(x for x in v if x <= q3 + reach))
        assert tuple(got[key])[2:] == pytest.approx(want)
