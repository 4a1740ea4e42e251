"""Jobs over the working table agree with their SQL statements (DuckDB) at sf0.01."""

from __future__ import annotations

import pytest

from tablesmith.plans import observations as obs
from tests.oracle import assert_same, duck

CASES = [
    (obs.bar_chart, obs.STACKED_BAR_SQL),
    (obs.pie_chart, obs.PIE_SHARES_SQL),
    (obs.bubble_chart, obs.BUBBLE_SUMS_SQL),
    (obs.group_aggregates, obs.GROUP_AGGREGATES_SQL),
    (obs.value_text_to_number, obs.TEXT_TO_NUMBER_SQL),
    (obs.filter_compare, obs.SECTOR_NOT_BUSINESS_SQL),
    (obs.filter_contains, obs.BREAKDOWN_PATTERN_SQL),
    (obs.filter_period_prefix, obs.PERIOD_PREFIX_SQL),
    (obs.filter_in, obs.SOURCE_CHOICE_SQL),
    (obs.filter_dates, obs.PERIOD_CHOICE_SQL),
    (obs.filter_range, obs.AMOUNT_RANGE_SQL),
    (obs.drop_rows_with_nulls, obs.ROWS_WITHOUT_NULLS_SQL),
    (obs.fill_constant_measures, obs.FILL_ZERO_SQL),
    (obs.fill_mean_measures, obs.FILL_MEAN_SQL),
    (obs.fill_mode_measures, obs.FILL_MODE_SQL),
    (obs.replace_number_values, obs.ZERO_TO_MINUS_ONE_SQL),
    (obs.minmax_scale, obs.MINMAX_SCALED_SQL),
    (obs.count_matches, obs.NA_CELLS_SQL),
    (obs.distinct_values, obs.SECTOR_CHOICES_SQL),
    (obs.measure_range, obs.MEASURE_RANGES_SQL),
    (obs.choropleth_unmatched, obs.UNMATCHED_LOCATIONS_SQL),
    (obs.country_codes, obs.NAME_TO_CODE_SQL),
    (obs.point_density, obs.CELL_DENSITY_SQL),
    (obs.point_density_smoothed, obs.SMOOTHED_DENSITY_SQL),
    (obs.scatter_map, obs.MAP_POINTS_SQL),
    (obs.amount_scatter, obs.SCATTER_POINTS_SQL),
    (obs.filtered_bar_chart, obs.FILTERED_COUNTRY_BARS_SQL),
    (obs.choropleth, obs.CHOROPLETH_ROWS_SQL),
    (obs.value_frequencies, obs.VALUE_COUNTS_SQL),
    (obs.relative_frequencies, obs.RELATIVE_COUNTS_SQL),
    (obs.weight_histogram, obs.WEIGHT_BINS_SQL),
    (obs.amount_box_stats, obs.HAZEN_BOX_SQL),
    (obs.amount_box_outliers, obs.BOX_OUTLIER_ROWS_SQL),
    (obs.sort_rows, obs.ORDERED_ROWS_SQL),
    (obs.browse_page, obs.PAGE_THREE_SQL),
    (obs.amount_line, obs.SOURCE_LINES_SQL),
    (obs.period_to_date, obs.PERIOD_DATES_SQL),
    (obs.observation_cleaning, obs.CLEANED_ROWS_SQL),
    (obs.bubble_map, obs.COUNTRY_BUBBLES_SQL),
    (obs.mark_coordinates, obs.COORDINATES_SQL),
    (lambda spark, folder: obs.column_distinct_counts(spark, folder).drop("role"), obs.COLUMN_DISTINCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ if c[0].__name__ != "<lambda>" else "column_distinct_counts" for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
