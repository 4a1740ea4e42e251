"""Corrected copies and saved forecasts follow from the proposals and predictions they are made of."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter, defaultdict

import pytest

from tablesmith.plans import series


def test_forecasts_add_predicted_differences_to_the_week_before(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    history = defaultdict(list)
    for r in series.daily_series_totals(spark, folder).orderBy("day").collect():
        history[r.series].append((r.day, r.total))
    predicted = defaultdict(dict)
    for r in series.arima_forecast(spark, folder).collect():
        predicted[r.series][r.step] = r.yhat
    got = defaultdict(lambda: defaultdict(dict))
    for r in series.daily_forecast(spark, folder).collect():
        got[r.series][r.kind][r.day] = r.value
    assert predicted
    for s, steps in predicted.items():
        levels = [v for _, v in history[s]]
        assert len(got[s]["forecast"]) == len(steps) == 30
        for h in range(1, 31):
            levels.append(None if levels[-7] is None else levels[-7] + steps[h])
            value = got[s]["forecast"][history[s][-1][0] + datetime.timedelta(h)]
            assert value == levels[-1] or math.isclose(value, levels[-1], rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("job, source", [("daily_forecast", "readings"), ("upload_series_forecast", "upload_lines"),
                                         ("observation_daily_forecast", "observations")])
def test_a_forecast_reads_its_source_only_once(spark, data_dir, monkeypatch, job, source):
    given = []
    inner = series.fc.forecast
    monkeypatch.setattr(series.fc, "forecast", lambda daily, *a, **k: given.append(daily) or inner(daily, *a, **k))
    getattr(series, job)(spark, os.path.join(data_dir, "sf0.001"))
    files = given[0].inputFiles()
    assert files and not any(f"{source}.parquet" in f for f in files)
