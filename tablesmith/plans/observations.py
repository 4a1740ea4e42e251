"""Jobs over the working table ``observations``: cleaning, filtering, profiling and charts.

The working table holds one row per reported figure.  Re-delivered rows are
exact copies and, as in an uploaded sheet, count like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith import roles
from tablesmith.functions.text import nan_to_null, parse_decimal, parse_period, tidy_spaces
from tablesmith.operators import aggregates, charts, columns, filters, geo, missing, ordering, profile
from tablesmith.sources.export import export_csv, load_export
from tablesmith.storage import save_table, table_path
from tablesmith.tables import load

TEXT_COLUMNS = ["source", "breakdown", "sector", "country", "region", "period", "value_text", "unit", "note"]
FREQUENCY_COLUMNS = TEXT_COLUMNS + ["obs_id", "year", "quantity", "estimated"]


#: Text columns whose values are drawn as bars, colours or places.
LABEL_COLUMNS = ["breakdown", "sector", "country", "region", "unit"]


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "observations")


# ---- cleaning -------------------------------------------------------------

def clean_observations(obs: DataFrame) -> DataFrame:
    """The standard edit chain: parse text measures and dates, label years, fill missing amounts."""
    edited = obs.select(
        "obs_id", "source", "country", "region",
        roles.with_role(parse_period(F.col("period")), "period_date", roles.DATE),
        roles.with_role(F.col("year").cast("string"), "year_label", roles.DIMENSION),
        roles.with_role(parse_decimal(F.col("value_text")), "value_number", roles.MEASURE),
        nan_to_null(F.col("amount")).alias("amount"),
        "quantity", "unit",
    )
    edited = missing.fill_mean(edited, ["amount"])
    return edited.select(
        "obs_id", "source", "country", "region", "period_date", "year_label", "value_number",
        roles.with_role(F.col("amount"), "amount", roles.MEASURE), "quantity", "unit")


def observation_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the working table and save the cleaned copy, replacing the previous one.

    The new columns carry their roles in the saved schema's metadata, and the
    role table of the cleaned copy is saved beside it.
    """
    cleaned = clean_observations(observations(spark, folder))
    path = table_path(spark, "observations_clean", folder)
    saved = save_table(cleaned, path)
    save_table(roles.infer_roles(saved), path + "_roles")
    return saved


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return roles.infer_roles(observations(spark, folder))


def value_text_to_number(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    return obs.select("obs_id", "value_text",
                      roles.with_role(parse_decimal(F.col("value_text")), "value_number", roles.MEASURE))


def period_to_date(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "period")
    return columns.cast_to_date(obs, "period", new="period_date")


def mark_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "lat", "lon")
    obs = columns.mark_coordinate(obs, "lat", roles.LATITUDE)
    return columns.mark_coordinate(obs, "lon", roles.LONGITUDE)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "amount", "quantity", "weight")
    return columns.minmax_scale(obs, ["amount", "quantity", "weight"], suffix="_scaled") \
        .select("obs_id", "amount_scaled", "quantity_scaled", "weight_scaled")


def replace_text_values(spark: SparkSession, folder: str) -> DataFrame:
    return columns.replace_text(observations(spark, folder), "C", "confidential")


def replace_number_values(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "amount", "quantity", "weight")
    return columns.replace_number(obs, 0, -1, ["amount", "quantity", "weight"])


def drop_rows_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "source", "country", "period", "amount")
    return missing.drop_nulls(obs, ["country", "period", "amount"])


def fill_constant_measures(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "amount", "quantity", "weight")
    return missing.fill_constant(obs, 0, ["amount", "quantity", "weight"])


def fill_mean_measures(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "amount", "quantity", "weight")
    return missing.fill_mean(obs, ["amount", "quantity", "weight"])


def fill_mode_measures(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "amount", "quantity", "year")
    return missing.fill_mode(obs, ["amount", "quantity", "year"])


# ---- filters, ordering, paging --------------------------------------------

def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    return filters.filter_compare(obs, "sector", "ne", "1) Business").select("obs_id", "source", "sector")


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    return filters.filter_contains(obs, "breakdown", "Wages|Capital").select("obs_id", "breakdown")


def filter_period_prefix(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    return filters.filter_date_prefix(obs, "period", "2020-03").select("obs_id", "period")


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    return filters.filter_in(obs, "source", ["energy_use", "population", "air_quality"]) \
        .select("obs_id", "source", "amount")


def filter_dates(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    return filters.filter_dates(obs, "period", ["2020-01-01", "2020-06-30", "2024-02-29"]) \
        .select("obs_id", "period")


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    return filters.filter_range(obs, "amount", 100, 1000).select("obs_id", "amount")


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "country", "amount")
    order = ordering.sort_keys(obs, [("country", "asc"), ("amount", "desc"), ("obs_id", "asc")])
    ranked = ordering.with_position(obs, order, (), "position")
    return ranked.select("position", "obs_id", "country", "amount")


def browse_page(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder)
    kept = filters.filter_all(obs, [("source", "eq", "energy_use"), ("amount", "gt", 50),
                                    ("country", "contains", "ia")])
    page = ordering.page_rows(kept.select("obs_id", "country", "amount", "period"),
                              [("amount", "desc"), ("obs_id", "asc")], page=3, size=8)
    return page.select("page_row", "obs_id", "country", "amount", "period")


def browse_last_page(spark: SparkSession, folder: str) -> DataFrame:
    """The last page of the whole working table by load time, read from the table saved in that order."""
    obs = observations(spark, folder).select("obs_id", "source", "loaded_at")
    path = table_path(spark, "observations_by_load_time", folder)
    ordering.save_pages(obs, ["loaded_at", "obs_id"], path)
    return ordering.read_page(spark, path, -1).select("page_row", "obs_id", "source", "loaded_at")


def working_table_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the working table as CSV files for each source, every row once, and load what the files hold."""
    rows = observations(spark, folder).dropDuplicates(["obs_id"])
    return load_export(spark, export_csv(rows, table_path(spark, "observations_csv", folder), "source"), rows.schema)


def label_standardisation(spark: SparkSession, folder: str) -> DataFrame:
    """One spelling for labels that differ only in case or spaces; the replaced spellings are kept for review."""
    rows = observations(spark, folder).select("obs_id", "source", *LABEL_COLUMNS).dropDuplicates(["obs_id"])
    tidy = save_table(rows.withColumns({c: tidy_spaces(c) for c in LABEL_COLUMNS}), table_path(spark, "tidy_labels", folder))
    replaced = save_table(columns.spellings_to_replace(tidy, LABEL_COLUMNS), table_path(spark, "replaced_spellings", folder))
    return save_table(columns.replace_spellings(tidy, replaced, LABEL_COLUMNS), table_path(spark, "standard_labels", folder))


# ---- aggregation and profiling --------------------------------------------

def group_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_aggregate(observations(spark, folder), ["source", "sector"], "amount")


def column_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_counts(observations(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_counts(observations(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_frequencies(observations(spark, folder), FREQUENCY_COLUMNS)


def relative_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.relative_frequencies(observations(spark, folder), FREQUENCY_COLUMNS)


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_top_values(observations(spark, folder), TEXT_COLUMNS)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(observations(spark, folder), "sector")


def measure_range(spark: SparkSession, folder: str) -> DataFrame:
    return profile.measure_range(observations(spark, folder), ["year", "amount", "quantity", "weight"])


def count_matches(spark: SparkSession, folder: str) -> DataFrame:
    return profile.count_matches(observations(spark, folder), "NA", TEXT_COLUMNS)


# ---- charts ----------------------------------------------------------------

def bar_chart(spark: SparkSession, folder: str) -> DataFrame:
    return charts.bar_data(observations(spark, folder), "source", "amount", color="sector")


def pie_chart(spark: SparkSession, folder: str) -> DataFrame:
    return charts.pie_data(observations(spark, folder), "source", "amount")


def weight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return charts.histogram(observations(spark, folder), "weight", bins=20)


def amount_histogram_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts in bins of 100: their long tail would leave bins between minimum and maximum nearly empty."""
    return charts.histogram_fixed_width(observations(spark, folder), "amount", 100)


def coordinate_histogram_2d(spark: SparkSession, folder: str) -> DataFrame:
    return charts.histogram_2d(observations(spark, folder), "lat", "lon", bins=(20, 20))


def amount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return charts.box_stats(observations(spark, folder), "amount", dim="source")


def amount_box_stats_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """One box per source and sector, rows without a sector included."""
    return charts.box_stats(observations(spark, folder), "amount", dim="source", color="sector")


def amount_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    out = charts.box_outliers(observations(spark, folder), "amount", dim="source",
                              keep=["obs_id", "amount"])
    return out.select("obs_id", "source", "amount")


def amount_approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return charts.box_stats(observations(spark, folder), "amount", dim="source", method="approx")


def amount_line(spark: SparkSession, folder: str) -> DataFrame:
    lines = charts.line_data(observations(spark, folder), "period", "amount", color="source",
                             detail=["obs_id"], tie="obs_id")
    return lines.select("source", "seq", "period_date", "amount", "obs_id")


def amount_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return charts.scatter_data(observations(spark, folder), "amount", "quantity", size="weight",
                               color="source", detail=["obs_id"]) \
        .select("obs_id", "amount", "quantity", "source", "marker")


def bubble_chart(spark: SparkSession, folder: str) -> DataFrame:
    return charts.bubble_data(observations(spark, folder), "source", "amount", "quantity", "weight",
                              period="year")


def filtered_bar_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Bars per country after the accumulated chart filters (chosen sources, amount range)."""
    obs = observations(spark, folder)
    kept = filters.filter_in(obs, "source", ["energy_use", "research_spend"])
    kept = filters.filter_range(kept, "amount", 0, 10000)
    return charts.bar_data(kept, "country", "amount", with_count=True)


# ---- maps ------------------------------------------------------------------

def countries(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "countries")


def choropleth(spark: SparkSession, folder: str) -> DataFrame:
    out = geo.choropleth_data(observations(spark, folder), "country", countries(spark, folder),
                              keep=["obs_id", "amount"])
    return out.select("obs_id", "location", "iso_a3", "admin", "amount")


def choropleth_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return geo.choropleth_unmatched(observations(spark, folder), "country", countries(spark, folder))


def bubble_map(spark: SparkSession, folder: str) -> DataFrame:
    out = geo.bubble_map_data(observations(spark, folder), "country", countries(spark, folder),
                              size="amount", color="source", keep=["obs_id"])
    return out.select("obs_id", "iso_a3", "source", "amount", "marker")


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder).select("obs_id", "country")
    return geo.names_to_codes(obs, "country", countries(spark, folder)).select("obs_id", "country", "location")


def point_density(spark: SparkSession, folder: str) -> DataFrame:
    return geo.density_map(observations(spark, folder), "lat", "lon", weight="weight")


def point_density_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    return geo.density_map_data(observations(spark, folder), "lat", "lon", weight="weight", radius=2)


def scatter_map(spark: SparkSession, folder: str) -> DataFrame:
    out = geo.scatter_map_data(observations(spark, folder), "lat", "lon", size="weight",
                               color="source", keep=["obs_id"])
    return out.select("obs_id", "lat", "lon", "source", "marker")


# ---- the same results stated in SQL (DuckDB dialect), used as test oracles --------------------

_AMOUNT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
_ISO_PERIOD = ("CASE WHEN regexp_matches(period, '^\\d{4}-\\d{2}-\\d{2}$') "
               "THEN TRY_CAST(period AS DATE) END")

STACKED_BAR_SQL = f"""
SELECT source, sector,
       COALESCE(SUM(a), 0)::DOUBLE AS total,
       COALESCE(SUM(CASE WHEN a > 0 THEN a END), 0)::DOUBLE AS positive,
       COALESCE(SUM(CASE WHEN a < 0 THEN a END), 0)::DOUBLE AS negative
FROM (SELECT source, sector, {_AMOUNT} AS a FROM observations)
GROUP BY source, sector
"""

PIE_SHARES_SQL = f"""
WITH kept AS (SELECT source, {_AMOUNT} AS a FROM observations WHERE {_AMOUNT} >= 0),
t AS (SELECT source, SUM(a) AS total FROM kept GROUP BY source)
SELECT source, total, CASE WHEN (SELECT SUM(a) FROM kept) = 0 THEN NULL
                           ELSE total / (SELECT SUM(a) FROM kept) END AS share
FROM t
"""

BUBBLE_SUMS_SQL = f"""
SELECT source, year,
       COALESCE(SUM({_AMOUNT}), 0)::DOUBLE AS sum_amount,
       COALESCE(SUM(quantity), 0)::BIGINT AS sum_quantity,
       COALESCE(SUM(CASE WHEN isnan(weight) THEN NULL ELSE weight END), 0)::DOUBLE AS sum_weight,
       COUNT(*) AS n_rows
FROM observations GROUP BY source, year
"""

GROUP_AGGREGATES_SQL = f"""
SELECT source, sector,
       COALESCE(SUM(a), 0)::DOUBLE AS sum_amount, AVG(a) AS avg_amount,
       MIN(a) AS min_amount, MAX(a) AS max_amount, COUNT(a) AS count_amount
FROM (SELECT source, sector, {_AMOUNT} AS a FROM observations
      WHERE source IS NOT NULL AND sector IS NOT NULL)
GROUP BY source, sector
"""

TEXT_TO_NUMBER_SQL = """
SELECT obs_id, value_text,
       CASE WHEN regexp_matches(trim(value_text), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
            THEN TRY_CAST(trim(value_text) AS DOUBLE) END AS value_number
FROM observations
"""

SECTOR_NOT_BUSINESS_SQL = """
SELECT obs_id, source, sector FROM observations WHERE sector IS DISTINCT FROM '1) Business'
"""

BREAKDOWN_PATTERN_SQL = """
SELECT obs_id, breakdown FROM observations WHERE regexp_matches(breakdown, 'Wages|Capital')
"""

PERIOD_PREFIX_SQL = """
SELECT obs_id, period FROM observations WHERE starts_with(period, '2020-03')
"""

SOURCE_CHOICE_SQL = """
SELECT obs_id, source, amount FROM observations
WHERE source IN ('energy_use', 'population', 'air_quality')
"""

PERIOD_CHOICE_SQL = f"""
SELECT obs_id, period FROM observations
WHERE {_ISO_PERIOD} IN (DATE '2020-01-01', DATE '2020-06-30', DATE '2024-02-29')
"""

AMOUNT_RANGE_SQL = f"""
SELECT obs_id, amount FROM observations WHERE {_AMOUNT} BETWEEN 100 AND 1000
"""

ROWS_WITHOUT_NULLS_SQL = """
SELECT obs_id, source, country, period, amount FROM observations
WHERE country IS NOT NULL AND period IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
"""

FILL_ZERO_SQL = f"""
SELECT obs_id, COALESCE({_AMOUNT}, 0)::DOUBLE AS amount, COALESCE(quantity, 0)::BIGINT AS quantity,
       COALESCE(CASE WHEN isnan(weight) THEN NULL ELSE weight END, 0)::DOUBLE AS weight
FROM observations
"""

FILL_MEAN_SQL = f"""
SELECT obs_id,
       COALESCE({_AMOUNT}, (SELECT AVG({_AMOUNT}) FROM observations)) AS amount,
       COALESCE(quantity::DOUBLE, (SELECT AVG(quantity) FROM observations)) AS quantity,
       COALESCE(CASE WHEN isnan(weight) THEN NULL ELSE weight END,
                (SELECT AVG(CASE WHEN isnan(weight) THEN NULL ELSE weight END) FROM observations)) AS weight
FROM observations
"""

FILL_MODE_SQL = f"""
WITH ma AS (SELECT {_AMOUNT} AS v, COUNT(*) AS c FROM observations WHERE {_AMOUNT} IS NOT NULL GROUP BY 1
            ORDER BY c DESC, v ASC LIMIT 1),
     mq AS (SELECT quantity AS v, COUNT(*) AS c FROM observations WHERE quantity IS NOT NULL GROUP BY 1
            ORDER BY c DESC, v ASC LIMIT 1),
     my AS (SELECT year AS v, COUNT(*) AS c FROM observations WHERE year IS NOT NULL GROUP BY 1
            ORDER BY c DESC, v ASC LIMIT 1)
SELECT obs_id, COALESCE({_AMOUNT}, (SELECT v FROM ma)) AS amount,
       COALESCE(quantity, (SELECT v FROM mq)) AS quantity, COALESCE(year, (SELECT v FROM my)) AS year
FROM observations
"""

ZERO_TO_MINUS_ONE_SQL = """
SELECT obs_id,
       CASE WHEN amount = 0 AND NOT isnan(amount) THEN -1.0 ELSE amount END AS amount,
       CASE WHEN quantity = 0 THEN -1 ELSE quantity END AS quantity,
       CASE WHEN weight = 0 AND NOT isnan(weight) THEN -1.0 ELSE weight END AS weight
FROM observations
"""

MINMAX_SCALED_SQL = f"""
WITH x AS (SELECT obs_id, {_AMOUNT} AS a, quantity::DOUBLE AS q,
                  CASE WHEN isnan(weight) THEN NULL ELSE weight END AS w FROM observations),
s AS (SELECT MIN(a) alo, MAX(a) ahi, MIN(q) qlo, MAX(q) qhi, MIN(w) wlo, MAX(w) whi FROM x)
SELECT obs_id,
       CASE WHEN ahi = alo THEN NULL ELSE (a - alo) / (ahi - alo) END AS amount_scaled,
       CASE WHEN qhi = qlo THEN NULL ELSE (q - qlo) / (qhi - qlo) END AS quantity_scaled,
       CASE WHEN whi = wlo THEN NULL ELSE (w - wlo) / (whi - wlo) END AS weight_scaled
FROM x, s
"""

NA_CELLS_SQL = """
SELECT c AS "column", SUM(CASE WHEN v = 'NA' THEN 1 ELSE 0 END)::BIGINT AS matches
FROM (UNPIVOT (SELECT source, breakdown, sector, country, region, period, value_text, unit, note
               FROM observations) ON COLUMNS(*) INTO NAME c VALUE v)
GROUP BY c
UNION ALL
SELECT c, 0 FROM (VALUES ('source'), ('breakdown'), ('sector'), ('country'), ('region'), ('period'),
                         ('value_text'), ('unit'), ('note')) t(c)
WHERE c NOT IN (SELECT c FROM (UNPIVOT (SELECT source, breakdown, sector, country, region, period,
                                               value_text, unit, note FROM observations)
                               ON COLUMNS(*) INTO NAME c VALUE v))
"""

SECTOR_CHOICES_SQL = "SELECT DISTINCT sector FROM observations WHERE sector IS NOT NULL"

MEASURE_RANGES_SQL = f"""
SELECT 'year' AS "column", MIN(year)::DOUBLE AS min_value, MAX(year)::DOUBLE AS max_value,
       CASE WHEN MAX(year) > 0 THEN log2(MAX(year)) END AS step FROM observations
UNION ALL SELECT 'amount', MIN({_AMOUNT}), MAX({_AMOUNT}),
       CASE WHEN MAX({_AMOUNT}) > 0 THEN log2(MAX({_AMOUNT})) END FROM observations
UNION ALL SELECT 'quantity', MIN(quantity)::DOUBLE, MAX(quantity)::DOUBLE,
       CASE WHEN MAX(quantity) > 0 THEN log2(MAX(quantity)) END FROM observations
UNION ALL SELECT 'weight', MIN(w), MAX(w), CASE WHEN MAX(w) > 0 THEN log2(MAX(w)) END
       FROM (SELECT CASE WHEN isnan(weight) THEN NULL ELSE weight END AS w FROM observations)
"""

UNMATCHED_LOCATIONS_SQL = """
SELECT country AS location, COUNT(*) AS n_rows FROM observations
WHERE country IS NOT NULL AND country NOT IN (SELECT admin FROM countries)
  AND country NOT IN (SELECT iso_a3 FROM countries WHERE iso_a3 IS NOT NULL)
GROUP BY country
"""

NAME_TO_CODE_SQL = """
SELECT o.obs_id, o.country, COALESCE(c.code, o.country) AS location
FROM observations o LEFT JOIN (SELECT admin, MIN(iso_a3) AS code FROM countries GROUP BY admin) c
  ON o.country = c.admin
"""

_VALID_POINT = ("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) "
                "AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")

CELL_DENSITY_SQL = f"""
SELECT floor(lat)::BIGINT AS cell_lat, floor(lon)::BIGINT AS cell_lon, COUNT(*) AS n,
       COALESCE(SUM(CASE WHEN isnan(weight) THEN NULL ELSE weight END), 0)::DOUBLE AS weight_sum
FROM observations WHERE {_VALID_POINT} GROUP BY 1, 2
"""

SMOOTHED_DENSITY_SQL = f"""
WITH cells AS ({CELL_DENSITY_SQL}),
off AS (SELECT * FROM range(-2, 3) a(dlat), range(-2, 3) b(dlon))
SELECT cell_lat + dlat AS cell_lat, cell_lon + dlon AS cell_lon,
       SUM(weight_sum * exp(-(dlat * dlat + dlon * dlon) / 2.0)) AS density
FROM cells, off GROUP BY 1, 2
"""

MAP_POINTS_SQL = f"""
WITH v AS (SELECT obs_id, lat, lon, source, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS w
           FROM observations WHERE {_VALID_POINT})
SELECT obs_id, lat, lon, source,
       CASE WHEN w >= 0 AND (SELECT MAX(w) FROM v) > 0 THEN 20 * sqrt(w / (SELECT MAX(w) FROM v)) END AS marker
FROM v
"""

SCATTER_POINTS_SQL = f"""
WITH v AS (SELECT obs_id, {_AMOUNT} AS amount, quantity, source,
                  CASE WHEN isnan(weight) THEN NULL ELSE weight END AS w
           FROM observations WHERE {_AMOUNT} IS NOT NULL AND quantity IS NOT NULL)
SELECT obs_id, amount, quantity, source,
       CASE WHEN w >= 0 AND (SELECT MAX(w) FROM v) > 0 THEN 20 * sqrt(w / (SELECT MAX(w) FROM v)) END AS marker
FROM v
"""

FILTERED_COUNTRY_BARS_SQL = f"""
SELECT country, SUM(a)::DOUBLE AS total, COALESCE(SUM(CASE WHEN a > 0 THEN a END), 0)::DOUBLE AS positive,
       COALESCE(SUM(CASE WHEN a < 0 THEN a END), 0)::DOUBLE AS negative, COUNT(*) AS n_rows
FROM (SELECT country, {_AMOUNT} AS a FROM observations
      WHERE source IN ('energy_use', 'research_spend') AND {_AMOUNT} BETWEEN 0 AND 10000)
GROUP BY country
"""

CHOROPLETH_ROWS_SQL = """
WITH keys AS (
  SELECT k, arg_min(iso_a3, ord) AS iso_a3, arg_min(admin, ord) AS admin FROM (
    SELECT admin AS k, admin, iso_a3, '0' || COALESCE(iso_a3, '') || admin AS ord FROM countries
    UNION ALL
    SELECT iso_a3, admin, iso_a3, '1' || iso_a3 || admin FROM countries
  ) WHERE k IS NOT NULL GROUP BY k)
SELECT o.obs_id, o.country AS location, keys.iso_a3, keys.admin, o.amount
FROM observations o JOIN keys ON o.country = keys.k
"""

VALUE_COUNTS_SQL = """
SELECT c AS "column", v AS value, COUNT(*) AS count
FROM (UNPIVOT (SELECT source, breakdown, sector, country, region, period, value_text, unit, note,
                      obs_id::VARCHAR AS obs_id, year::VARCHAR AS year, quantity::VARCHAR AS quantity,
                      estimated::VARCHAR AS estimated FROM observations)
      ON COLUMNS(*) INTO NAME c VALUE v)
WHERE v IS NOT NULL GROUP BY c, v
"""

RELATIVE_COUNTS_SQL = f"""
WITH f AS ({VALUE_COUNTS_SQL})
SELECT "column", value, count, 100.0 * count / MAX(count) OVER (PARTITION BY "column") AS pct_of_max FROM f
"""

WEIGHT_BINS_SQL = """
WITH v AS (SELECT CASE WHEN isnan(weight) THEN NULL ELSE weight END AS x FROM observations),
s AS (SELECT MIN(x) lo, MAX(x) hi, (MAX(x) - MIN(x)) / 20.0 AS w, COUNT(x) AS n FROM v),
r AS (SELECT x, floor((x - s.lo) / s.w)::INT + 1 AS raw, s.lo, s.w FROM v, s WHERE x IS NOT NULL AND s.w > 0),
b AS (SELECT least(greatest(CASE WHEN x < lo + (raw - 1) * w THEN raw - 1
                                 WHEN x >= lo + raw * w THEN raw + 1 ELSE raw END, 1), 20) AS bin FROM r
      UNION ALL SELECT 1 FROM v, s WHERE x IS NOT NULL AND s.w = 0)
SELECT g.bin::INT AS bin, s.lo + (g.bin - 1) * s.w AS bin_lo, s.lo + g.bin * s.w AS bin_hi,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.bin) AS count
FROM s, range(1, 21) g(bin) WHERE s.n > 0
"""

HAZEN_BOX_SQL = f"""
WITH v AS (SELECT source, {_AMOUNT} AS x FROM observations WHERE {_AMOUNT} IS NOT NULL),
r AS (SELECT source, x, row_number() OVER (PARTITION BY source ORDER BY x) - 1 AS i,
             COUNT(*) OVER (PARTITION BY source) AS n FROM v),
h AS (SELECT source, n, p, least(greatest(p * n - 0.5, 0), n - 1) AS h
      FROM (SELECT DISTINCT source, n FROM r), (VALUES (0.25), (0.5), (0.75)) t(p)),
q AS (SELECT h.source, h.n, h.p,
             lo.x + (h.h - floor(h.h)) * (hi.x - lo.x) AS q
      FROM h JOIN r lo ON lo.source = h.source AND lo.i = floor(h.h)
             JOIN r hi ON hi.source = h.source AND hi.i = ceil(h.h)),
s AS (SELECT source, MAX(n) AS n, MAX(CASE WHEN p = 0.25 THEN q END) AS q1,
             MAX(CASE WHEN p = 0.5 THEN q END) AS median, MAX(CASE WHEN p = 0.75 THEN q END) AS q3
      FROM q GROUP BY source)
SELECT s.source, s.n, s.q1, s.median, s.q3,
       MIN(CASE WHEN v.x >= s.q1 - 1.5 * (s.q3 - s.q1) THEN v.x END) AS lower_whisker,
       MAX(CASE WHEN v.x <= s.q3 + 1.5 * (s.q3 - s.q1) THEN v.x END) AS upper_whisker
FROM s JOIN v ON v.source = s.source
GROUP BY s.source, s.n, s.q1, s.median, s.q3
"""

BOX_OUTLIER_ROWS_SQL = f"""
WITH b AS ({HAZEN_BOX_SQL})
SELECT o.obs_id, o.source, o.amount FROM observations o JOIN b ON o.source = b.source
WHERE {_AMOUNT} IS NOT NULL AND (o.amount < b.lower_whisker OR o.amount > b.upper_whisker)
"""

ORDERED_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY country ASC NULLS LAST, {_AMOUNT} DESC NULLS LAST, obs_id ASC) AS position,
       obs_id, country, amount
FROM observations
"""

PAGE_THREE_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_AMOUNT} DESC NULLS LAST, obs_id) - 1)::INT AS page_row,
       obs_id, country, amount, period
FROM (SELECT * FROM observations
      WHERE source = 'energy_use' AND {_AMOUNT} > 50 AND regexp_matches(country, 'ia')
      ORDER BY {_AMOUNT} DESC NULLS LAST, obs_id LIMIT 8 OFFSET 24)
"""

SOURCE_LINES_SQL = f"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY d, obs_id) AS seq, d AS period_date,
       amount, obs_id
FROM (SELECT source, {_ISO_PERIOD} AS d, amount, obs_id FROM observations) WHERE d IS NOT NULL
"""

COLUMN_DISTINCT_SQL = """
SELECT 'obs_id' AS "column", COUNT(DISTINCT obs_id) AS distinct_values FROM observations
UNION ALL SELECT 'source' AS "column", COUNT(DISTINCT source) AS distinct_values FROM observations
UNION ALL SELECT 'breakdown' AS "column", COUNT(DISTINCT breakdown) AS distinct_values FROM observations
UNION ALL SELECT 'sector' AS "column", COUNT(DISTINCT sector) AS distinct_values FROM observations
UNION ALL SELECT 'country' AS "column", COUNT(DISTINCT country) AS distinct_values FROM observations
UNION ALL SELECT 'region' AS "column", COUNT(DISTINCT region) AS distinct_values FROM observations
UNION ALL SELECT 'year' AS "column", COUNT(DISTINCT year) AS distinct_values FROM observations
UNION ALL SELECT 'period' AS "column", COUNT(DISTINCT period) AS distinct_values FROM observations
UNION ALL SELECT 'value_text' AS "column", COUNT(DISTINCT value_text) AS distinct_values FROM observations
UNION ALL SELECT 'amount' AS "column", COUNT(DISTINCT CASE WHEN isnan(amount) THEN NULL WHEN amount = 0 THEN 0.0 ELSE amount END) AS distinct_values FROM observations
UNION ALL SELECT 'quantity' AS "column", COUNT(DISTINCT quantity) AS distinct_values FROM observations
UNION ALL SELECT 'unit' AS "column", COUNT(DISTINCT unit) AS distinct_values FROM observations
UNION ALL SELECT 'lat' AS "column", COUNT(DISTINCT CASE WHEN isnan(lat) THEN NULL WHEN lat = 0 THEN 0.0 ELSE lat END) AS distinct_values FROM observations
UNION ALL SELECT 'lon' AS "column", COUNT(DISTINCT CASE WHEN isnan(lon) THEN NULL WHEN lon = 0 THEN 0.0 ELSE lon END) AS distinct_values FROM observations
UNION ALL SELECT 'weight' AS "column", COUNT(DISTINCT CASE WHEN isnan(weight) THEN NULL WHEN weight = 0 THEN 0.0 ELSE weight END) AS distinct_values FROM observations
UNION ALL SELECT 'estimated' AS "column", COUNT(DISTINCT estimated) AS distinct_values FROM observations
UNION ALL SELECT 'note' AS "column", COUNT(DISTINCT note) AS distinct_values FROM observations
UNION ALL SELECT 'loaded_at' AS "column", COUNT(DISTINCT loaded_at) AS distinct_values FROM observations
"""

_PERIOD_PARTS = """
  CASE WHEN regexp_matches(p, '^\\d{4}[-/. ]\\d{1,2}[-/. ]\\d{1,2}$')
       THEN TRY_CAST(regexp_extract(p, '^(\\d{4})[-/. ](\\d{1,2})[-/. ](\\d{1,2})$', 1) || '-' ||
                     lpad(regexp_extract(p, '^(\\d{4})[-/. ](\\d{1,2})[-/. ](\\d{1,2})$', 2), 2, '0') || '-' ||
                     lpad(regexp_extract(p, '^(\\d{4})[-/. ](\\d{1,2})[-/. ](\\d{1,2})$', 3), 2, '0') AS DATE)
       WHEN regexp_matches(p, '^\\d{1,2}[-/. ]\\d{1,2}[-/. ](\\d{2}|\\d{4})$')
       THEN TRY_CAST(lpad((CASE WHEN length(regexp_extract(p, '(\\d+)$', 1)) = 2
                           THEN CASE WHEN regexp_extract(p, '(\\d+)$', 1)::INT < 69
                                     THEN 2000 + regexp_extract(p, '(\\d+)$', 1)::INT
                                     ELSE 1900 + regexp_extract(p, '(\\d+)$', 1)::INT END
                           ELSE regexp_extract(p, '(\\d+)$', 1)::INT END)::VARCHAR, 4, '0') || '-' ||
                     lpad(regexp_extract(p, '^\\d{1,2}[-/. ](\\d{1,2})', 1), 2, '0') || '-' ||
                     lpad(regexp_extract(p, '^(\\d{1,2})', 1), 2, '0') AS DATE)
  END"""

PERIOD_DATES_SQL = f"""
SELECT obs_id, period, {_PERIOD_PARTS} AS period_date
FROM (SELECT obs_id, period, trim(period) AS p FROM observations)
"""

CLEANED_ROWS_SQL = f"""
SELECT obs_id, source, country, region, {_PERIOD_PARTS} AS period_date, year::VARCHAR AS year_label,
       CASE WHEN regexp_matches(trim(value_text), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
            THEN TRY_CAST(trim(value_text) AS DOUBLE) END AS value_number,
       COALESCE({_AMOUNT}, (SELECT AVG({_AMOUNT}) FROM observations)) AS amount, quantity, unit
FROM (SELECT *, trim(period) AS p FROM observations)
"""

COUNTRY_BUBBLES_SQL = f"""
WITH keys AS (
  SELECT k, arg_min(iso_a3, ord) AS iso_a3 FROM (
    SELECT admin AS k, iso_a3, '0' || COALESCE(iso_a3, '') || admin AS ord FROM countries
    UNION ALL SELECT iso_a3, iso_a3, '1' || iso_a3 || admin FROM countries) WHERE k IS NOT NULL GROUP BY k),
m AS (SELECT o.obs_id, keys.iso_a3, o.source, o.amount, {_AMOUNT} AS a FROM observations o JOIN keys ON o.country = keys.k)
SELECT obs_id, iso_a3, source, amount,
       CASE WHEN a >= 0 AND (SELECT MAX(a) FROM m) > 0 THEN 20 * sqrt(a / (SELECT MAX(a) FROM m)) END AS marker
FROM m
"""

COORDINATES_SQL = "SELECT obs_id, lat AS latitude, lon AS longitude FROM observations"
