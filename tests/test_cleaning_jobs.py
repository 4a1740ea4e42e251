"""Saved pages, standard labels, clean series and grid histograms against plain Python."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter, defaultdict

import pytest

from tablesmith.operators import forecast, ordering
from tablesmith.plans import observations as obs
from tablesmith.plans import series
from tablesmith.tables import load


def test_saved_pages_equal_pages_of_the_whole_order(spark, tmp_path):
    df = spark.createDataFrame([(i, i * 7919 % 101 if i % 10 else None) for i in range(1003)], "id long, v long").repartition(5)
    by = [("v", "desc"), ("id", "asc")]
    ordering.save_pages(df, by, str(tmp_path / "pages"), range_rows=50)
    rows = sorted(map(tuple, df.collect()), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for page in (0, 6, 124, 125, -1, -2, 200):
        got = ordering.read_page(spark, str(tmp_path / "pages"), page, range_rows=50)
        at = page if page >= 0 else 126 + page
        assert [tuple(r) for r in got.collect()] == [(*r, i) for i, r in enumerate(rows[8 * at:8 * at + 8])]
    plan = ordering.read_page(spark, str(tmp_path / "pages"), 6, range_rows=50)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(__range" in plan


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_labels_take_their_most_frequent_spelling(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = {r.obs_id: r for r in load(spark, folder, "observations").collect()}
    tidy = lambda t: t if t is None else " ".join(w for w in t.strip(" ").split(" ") if w)
    want = {i: [i, r.source] for i, r in rows.items()}
    for c in obs.LABEL_COLUMNS:
        spellings = defaultdict(Counter)
        for r in rows.values():
            if r[c] is not None:
                spellings[tidy(r[c]).lower()][tidy(r[c])] += 1
        best = {k: min(s, key=lambda t: (-s[t], t)) for k, s in spellings.items()}
        for i, r in rows.items():
            want[i].append(None if r[c] is None else best[tidy(r[c]).lower()])
    got = obs.label_standardisation(spark, folder).collect()
    assert len(got) == len(want) and all(list(r) == want[r.obs_id] for r in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_series_have_a_row_for_every_day(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = defaultdict(dict)
    for r in series.daily_series_cleaning(spark, folder).collect():
        assert r.day not in got[r.series]
        got[r.series][r.day] = r.value, r.filled
    sent = defaultdict(set)
    for r in load(spark, folder, "readings").selectExpr("series", "day", "value").collect():
        text = r.day and (r.day if r.day[4:5] == "-" else "-".join(reversed(r.day.split("."))))
        try:
            day = datetime.date.fromisoformat(text or "")
        except ValueError:
            continue
        if r.value is not None and not math.isnan(r.value):
            sent[r.series].add((day, r.value))
    assert got.keys() == sent.keys()
    for s, values in sent.items():
        known = defaultdict(float)
        for day, v in values:
            known[day] += v
        days = sorted(known)
        assert sorted(got[s]) == [days[0] + datetime.timedelta(i) for i in range((days[-1] - days[0]).days + 1)]
        for a, b in zip(days, [*days[1:], None]):
            assert math.isclose(got[s][a][0], known[a], rel_tol=1e-9, abs_tol=1e-9) and not got[s][a][1]
            for i in range(1, (b - a).days if b else 0):
                line = known[a] + (known[b] - known[a]) * i / (b - a).days
                value, filled = got[s][a + datetime.timedelta(i)]
                assert filled and math.isclose(value, line, rel_tol=1e-9, abs_tol=1e-6)


def test_infinite_or_missing_days_give_no_rows(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", datetime.date(2020, 1, 1), float("nan"))], "s string, d date, v double")
    assert forecast.clean_daily_series(df, "s", "d", "v").count() == 0


def test_grid_histogram_counts_every_point(spark, sf001):
    points = [(r.lat, r.lon) for r in load(spark, sf001, "observations").collect() if r.lat is not None and r.lon is not None]
    (x0, x1), (y0, y1) = [(min(v), max(v)) for v in zip(*points)]
    place = lambda v, low, high: min(int((v - low) / ((high - low) / 20)) + 1, 20)
    want = Counter((place(x, x0, x1), place(y, y0, y1)) for x, y in points)
    assert {(r.x_bin, r.y_bin): r["count"] for r in obs.coordinate_histogram_2d(spark, sf001).collect()} == want
