"""Series and upload jobs agree with their SQL statements (DuckDB) at sf0.01."""

from __future__ import annotations

import pytest

from tablesmith.plans import gazetteer, series, uploads
from tests.oracle import assert_same, duck

CASES = [
    (series.daily_series_totals, series.DAILY_TOTALS_SQL),
    (series.seasonal_difference, series.WEEKLY_DIFFERENCES_SQL),
    (series.future_dates, series.NEXT_DAYS_SQL),
    (uploads.upload_malformed_lines, uploads.MALFORMED_LINES_SQL),
    (uploads.upload_cells, uploads.CELL_TABLE_SQL),
    (uploads.upload_schema_inference, uploads.COLUMN_TYPES_SQL),
    (uploads.upload_column_roles, uploads.COLUMN_ROLES_SQL),
    (uploads.upload_value_frequencies, uploads.UPLOAD_VALUE_COUNTS_SQL),
    (uploads.spending_totals_by_year, uploads.SPENDING_YEAR_TOTALS_SQL),
    (uploads.upload_points_density, uploads.POINT_CELLS_SQL),
    (uploads.upload_profile, uploads.UPLOAD_PROFILE_SQL),
    (uploads.population_upload_totals, uploads.POPULATION_TOTALS_SQL),
    (gazetteer.region_names_load, uploads.REGION_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
