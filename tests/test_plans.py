"""Plan checks: filters reach the scan, columns are pruned, Python runs only where intended."""

from __future__ import annotations

import pytest

from tablesmith.plans import observations as obs
from tablesmith.plans import uploads

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [obs.bar_chart, obs.pie_chart, obs.group_aggregates, obs.value_frequencies,
            obs.relative_frequencies, obs.weight_histogram, obs.coordinate_histogram_2d,
            obs.browse_page, obs.filtered_bar_chart, obs.point_density_smoothed, obs.choropleth,
            obs.minmax_scale, obs.fill_mode_measures, obs.approx_distinct_counts,
            uploads.upload_profile, uploads.spending_totals_by_year, uploads.population_upload_totals]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_the_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job,pushed", [
    (obs.filter_range, "GreaterThanOrEqual(amount,100.0)"),
    (obs.filter_in, "In(source,"),
    (obs.browse_page, "EqualTo(source,energy_use)"),
])
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    assert pushed in _plan(job(spark, sf001)).replace(" ", "")


def test_projection_is_pruned(spark, sf001):
    assert "ReadSchema:struct<obs_id:bigint,amount:double>" in _plan(obs.filter_range(spark, sf001)).replace(" ", "")
