"""Jobs over uploaded CSV files stored as ``uploads`` and ``upload_lines``.

These are the loader's steps for every uploaded file at once: parse cells,
report malformed lines, infer column types and roles, profile values, and
load the known sheet shapes (spending, population, daily series, points)
into typed tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith import roles
from tablesmith.functions.text import (
    BOOLEAN_TOKENS,
    DATE_LIKE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal,
    trim_spaces,
)
from tablesmith.operators import columns, geo, profile
from tablesmith.sources import lines as csvlines
from tablesmith.sources.csv import read_sheets
from tablesmith.sources.gazetteer import region_names
from tablesmith.storage import save_table, table_path
from tablesmith.tables import load

SPENDING_HEADER = ["Table", "Breakdown", "Secondary_Breakdown", "Year", "Value", "Unit"]
POPULATION_HEADER = ["region", "municipality", " population"]
SERIES_HEADER = ["date", "value", "series"]
POINTS_HEADER = ["label", "lat", "lon", "weight"]


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "upload_lines")


# ---- cells, malformed lines, types, roles, profile -------------------------

def upload_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every upload into a long cell table; save it and quarantine over-long lines."""
    lines = upload_lines(spark, folder)
    too_long = csvlines.malformed_lines(lines).where(F.col("reason") == "too_many")
    save_table(too_long, table_path(spark, "upload_quarantine", folder))
    return save_table(csvlines.cells(lines), table_path(spark, "upload_cells", folder))


def upload_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csvlines.malformed_lines(upload_lines(spark, folder))


def column_types(cells: DataFrame) -> DataFrame:
    """Per upload column: non-null cell count and the inferred type (long, double, boolean, string).

    A column without values is double, as a CSV reader makes an all-missing
    column floating.  One grouped aggregate with partial aggregation.
    """
    v = F.col("value")
    t = trim_spaces(v)
    agg = cells.groupBy("upload_id", "col_pos", "col_name").agg(
        F.count(v).alias("non_null"),
        F.bool_and(F.when(v.isNotNull(), t.rlike(INTEGER_PATTERN))).alias("__int"),
        F.bool_and(F.when(v.isNotNull(), t.rlike(DECIMAL_PATTERN))).alias("__dec"),
        F.bool_and(F.when(v.isNotNull(), v.isin(*BOOLEAN_TOKENS))).alias("__bool"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(DATE_LIKE_PATTERN))).alias("__datelike"),
        F.count_distinct(v).alias("distinct_values"),
    )
    inferred = (F.when(F.col("non_null") == 0, F.lit("double"))
                .when(F.col("__int"), F.lit("long"))
                .when(F.col("__dec"), F.lit("double"))
                .when(F.col("__bool"), F.lit("boolean"))
                .otherwise(F.lit("string")))
    return agg.withColumn("inferred_type", inferred)


def upload_columns(lines: DataFrame) -> DataFrame:
    """:func:`column_types` for every header position, also of uploads without a single data line."""
    heads = csvlines.header_names(lines).select("upload_id", F.posexplode("header").alias("col_pos", "col_name"))
    types = column_types(csvlines.cells(lines)).drop("col_name")
    return heads.join(types, ["upload_id", "col_pos"], "left") \
        .fillna(0, ["non_null", "distinct_values"]).fillna("double", ["inferred_type"])


def _role(name: str = "col_name") -> tuple:
    low = F.lower(F.col(name))
    role = (F.when(low.isin(*roles.LONGITUDE_NAMES) | low.isin(*roles.LATITUDE_NAMES), F.lit(roles.DIMENSION))
            .when((F.col("inferred_type") == "string") & (F.col("non_null") > 0) & F.col("__datelike"),
                  F.lit(roles.DATE))
            .when(F.col("inferred_type") == "string", F.lit(roles.DIMENSION))
            .otherwise(F.lit(roles.MEASURE)))
    geo_tag = (F.when(low.isin(*roles.LONGITUDE_NAMES), F.lit(roles.LONGITUDE))
               .when(low.isin(*roles.LATITUDE_NAMES), F.lit(roles.LATITUDE)))
    return role, geo_tag


def upload_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    types = upload_columns(upload_lines(spark, folder))
    return types.select("upload_id", "col_pos", "col_name", F.col("non_null").cast("long"), "inferred_type")


def upload_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    types = upload_columns(upload_lines(spark, folder))
    role, geo_tag = _role()
    return types.select("upload_id", "col_pos", "col_name", role.alias("role"), geo_tag.alias("geo"))


def upload_profile(spark: SparkSession, folder: str) -> DataFrame:
    lines = upload_lines(spark, folder)
    types = upload_columns(lines)
    rows = csvlines.kept_lines(lines).groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    role, _ = _role()
    return types.join(rows, "upload_id", "left").select(
        "upload_id", "col_pos", "col_name", role.alias("role"),
        F.col("distinct_values").cast("long"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def upload_chart_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The charts that each upload's columns allow."""
    return roles.possible_charts(upload_column_roles(spark, folder), ["upload_id"])


def location_columns(cells: DataFrame, names: DataFrame) -> DataFrame:
    """The column of each upload that holds place names: ``upload_id, col_pos, col_name, gazetteer, n_cells, n_matched``.

    ``names`` lists ``gazetteer, name``.  A column qualifies if half of its cells at least equal a name; the one with
    the most such cells wins, then the first column, then the first gazetteer by name.
    """
    column = ["upload_id", "col_pos", "col_name"]
    values = cells.where("value IS NOT NULL").groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    totals = values.groupBy(*column).agg(F.sum("n").alias("n_cells"))
    known = names.distinct().withColumnRenamed("name", "value")
    matched = values.join(known, "value").groupBy(*column, "gazetteer").agg(F.sum("n").alias("n_matched"))
    fit = matched.join(totals, column).where(2 * F.col("n_matched") >= F.col("n_cells"))
    order = F.struct((-F.col("n_matched")).alias("rank"), "col_pos", "gazetteer", "col_name", "n_cells", "n_matched")
    return fit.groupBy("upload_id").agg(F.min(order).alias("best")) \
        .select("upload_id", *[F.col(f"best.{c}").alias(c) for c in ("col_pos", "col_name", "gazetteer", "n_cells", "n_matched")])


def upload_location_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Where each uploaded file names its countries or regions, so that a map needs no question."""
    countries = load(spark, folder, "countries").select(F.lit("countries").alias("gazetteer"), F.explode(F.array("admin", "iso_a3")).alias("name"))
    regions = region_names(load(spark, folder, "regions")).select(F.lit("regions").alias("gazetteer"), "name")
    return location_columns(csvlines.cells(upload_lines(spark, folder)), countries.unionByName(regions))


def repeated_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads whose lines all equal an earlier upload's: ``upload_id, file_name, original_id, n_lines``.

    Each upload gets a digest that adds up hashes of its numbered lines, so neither the lines' order of
    arrival nor a hot file needs a sort.  Uploads with the digest of an earlier one are then compared with
    it line by line.
    """
    distinct = lines.select("upload_id", "line_no", "line").dropDuplicates(["upload_id", "line_no"])
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), "line_no", "line").cast("decimal(38,0)"))
    digests = distinct.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_lines"), total(1).alias("d1"), total(2).alias("d2"))
    known = digests.join(uploads.select("upload_id", "file_name", "uploaded_at"), "upload_id")
    same = ["n_lines", "d1", "d2"]
    firsts = known.groupBy(*same).agg(F.min(F.struct("uploaded_at", "upload_id")).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select(*same, F.col("first.upload_id").alias("original_id"))
    pairs = known.join(firsts, same).where("upload_id <> original_id").select("upload_id", "file_name", "original_id", "n_lines")

    copies = distinct.join(pairs, "upload_id")
    originals = distinct.select(F.col("upload_id").alias("original_id"), "line_no", F.col("line").alias("original_line")) \
        .join(pairs.select("original_id").distinct(), "original_id", "left_semi")
    return copies.join(originals, ["original_id", "line_no"]).where("line = original_line") \
        .groupBy("upload_id", "file_name", "original_id", "n_lines").agg(F.count(F.lit(1)).alias("equal")) \
        .where("equal = n_lines").select("upload_id", "file_name", "original_id", "n_lines")


def reuploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that repeat an earlier upload, so that totals can leave them out."""
    return repeated_uploads(load(spark, folder, "uploads"), upload_lines(spark, folder))


def upload_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    c = csvlines.cells(upload_lines(spark, folder)).where(F.col("value").isNotNull())
    freq = c.groupBy("upload_id", "col_pos", "col_name", "value").agg(F.count(F.lit(1)).alias("count"))
    tops = freq.groupBy("upload_id", "col_pos").agg(F.max("count").alias("__top"))
    return freq.join(tops, ["upload_id", "col_pos"], "inner") \
        .withColumn("pct_of_max", F.lit(100.0) * F.col("count") / F.col("__top")).drop("__top")


# ---- sheets that arrive as files ----------------------------------------------

def edit_daily_sheets(spark: SparkSession, folders: dict[str, str], out: str) -> DataFrame:
    """Load daily sheets whose dates have month names, keep ``upload_id, day, reading``, and save them to ``out``.

    ``folders`` names a folder of files for each order of day, month and year (see :func:`cast_to_date`).
    """
    edited = []
    for order, path in folders.items():
        sheet = columns.drop_column(read_sheets(spark, path, SERIES_HEADER), "series")
        sheet = columns.rename_column(sheet, "value", "reading")
        dated = columns.cast_to_date(sheet, "date", order, new="day", month_names=True)
        edited.append(dated.select("upload_id", "day", parse_decimal("reading").alias("reading")))
    return save_table(reduce(DataFrame.unionByName, edited), out)


def load_legacy_points(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load point sheets that a spreadsheet saved in windows-1252 into one typed table, saved to ``out``."""
    sheet = read_sheets(spark, path, POINTS_HEADER, "windows-1252")
    numbers = [parse_decimal(c).alias(c) for c in ("lat", "lon", "weight")]
    return save_table(sheet.select("upload_id", "label", *numbers), out)


# ---- known sheet shapes ------------------------------------------------------

def spending_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every spending sheet (Table, Breakdown, Secondary_Breakdown, Year, Value, Unit)."""
    s = csvlines.sheet(lines, SPENDING_HEADER,
                       ["table_name", "breakdown", "secondary_breakdown", "year", "value", "unit"])
    return s.select(
        "upload_id", "line_no", "table_name", "breakdown", "secondary_breakdown",
        F.when(F.col("year").rlike(INTEGER_PATTERN), F.col("year").try_cast("long")).alias("year"),
        parse_decimal(F.col("value")).alias("value"), "unit")


def spending_upload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all spending sheets into one typed table; over-long lines go to quarantine.

    Both tables are overwritten, so a rerun over the same uploads gives the same result.
    """
    lines = upload_lines(spark, folder)
    spending_heads = csvlines.header_names(lines).where(
        F.col("header") == F.array(*[F.lit(n) for n in SPENDING_HEADER])).select("upload_id")
    too_long = csvlines.malformed_lines(lines).where(F.col("reason") == "too_many") \
        .join(spending_heads, "upload_id", "left_semi")
    save_table(too_long, table_path(spark, "spending_quarantine", folder))
    return save_table(spending_rows(lines), table_path(spark, "spending", folder))


def spending_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    rows = spending_rows(upload_lines(spark, folder))
    labelled = rows.withColumn("year_label", F.col("year").cast("string")) \
        .where(F.col("year_label").isNotNull() & F.col("table_name").isNotNull())
    return labelled.groupBy("table_name", "year_label").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("sum_value"),
        F.count("value").alias("count_value"))


def population_upload_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Population per region over all municipality sheets, linked to the region gazetteer by any name."""
    s = csvlines.sheet(upload_lines(spark, folder), POPULATION_HEADER, ["region", "municipality", "population"])
    pop = F.when(trim_spaces(F.col("population")).rlike(INTEGER_PATTERN),
                 trim_spaces(F.col("population")).try_cast("long"))
    totals = s.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.coalesce(F.sum(pop), F.lit(0)).cast("long").alias("population"),
        F.count_distinct("municipality").alias("municipalities"))
    names = region_names(load(spark, folder, "regions")).groupBy(F.col("name").alias("__name")) \
        .agg(F.min("region_id").alias("region_id"))
    return totals.join(names, totals["region"] == names["__name"], "left") \
        .select("region", "region_id", "population", F.col("municipalities").cast("long"))


def upload_points_density(spark: SparkSession, folder: str) -> DataFrame:
    s = csvlines.sheet(upload_lines(spark, folder), POINTS_HEADER)
    pts = s.select(parse_decimal(F.col("lat")).alias("lat"), parse_decimal(F.col("lon")).alias("lon"),
                   parse_decimal(F.col("weight")).alias("weight"))
    return geo.density_map(pts, "lat", "lon", weight="weight")


def upload_daily_series(lines: DataFrame) -> DataFrame:
    """Per daily sheet (date, value, series) and day: the sum of the numeric values."""
    from tablesmith.functions.text import iso_date

    s = csvlines.sheet(lines, SERIES_HEADER)
    return s.select("upload_id", iso_date(F.col("date")).alias("day"),
                    parse_decimal(F.col("value")).alias("value")) \
        .where(F.col("day").isNotNull()) \
        .groupBy("upload_id", "day").agg(F.sum("value").alias("total"))


# ---- the same results stated in SQL (DuckDB dialect), used as test oracles --------------------

_FIELDS = ("regexp_extract_all(txt, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)")
_CLEAN_LINES = f"""
SELECT upload_id, line_no, len({_FIELDS}) AS n_fields FROM (
  SELECT DISTINCT upload_id, line_no,
         CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS txt
  FROM upload_lines) WHERE txt <> ''
"""

MALFORMED_LINES_SQL = f"""
WITH l AS ({_CLEAN_LINES}),
h AS (SELECT upload_id, n_fields AS n_header FROM l WHERE line_no = 0)
SELECT l.upload_id, l.line_no, l.n_fields::INT AS n_fields, h.n_header::INT AS n_header,
       CASE WHEN l.n_fields > h.n_header THEN 'too_many' ELSE 'too_few' END AS reason
FROM l JOIN h USING (upload_id) WHERE l.line_no > 0 AND l.n_fields <> h.n_header
"""

_NULL_TOKENS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

CELL_TABLE_SQL = f"""
WITH t AS (
  SELECT DISTINCT upload_id, line_no,
         CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS txt
  FROM upload_lines),
f AS (
  SELECT upload_id, line_no,
         list_transform({_FIELDS}, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                             THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM t WHERE txt <> ''),
h AS (SELECT upload_id, fields AS header FROM f WHERE line_no = 0),
d AS (SELECT f.upload_id, f.line_no, f.fields, h.header FROM f JOIN h USING (upload_id)
      WHERE f.line_no > 0 AND len(f.fields) <= len(h.header))
SELECT upload_id, line_no, (i - 1)::INT AS col_pos, header[i] AS col_name,
       CASE WHEN fields[i] IN ({_NULL_TOKENS_SQL}) THEN NULL ELSE fields[i] END AS value
FROM d, LATERAL (SELECT unnest(range(1, len(d.header) + 1)) AS i)
"""

_INT_RE = "'^[+-]?\\d+$'"
_DEC_RE = "'^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$'"

COLUMN_TYPES_SQL = f"""
WITH c AS ({CELL_TABLE_SQL})
SELECT upload_id, col_pos, col_name, COUNT(value) AS non_null,
       CASE WHEN COUNT(value) = 0 THEN 'double'
            WHEN bool_and(regexp_matches(trim(value), {_INT_RE})) THEN 'long'
            WHEN bool_and(regexp_matches(trim(value), {_DEC_RE})) THEN 'double'
            WHEN bool_and(value IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM c GROUP BY upload_id, col_pos, col_name
"""

COLUMN_ROLES_SQL = f"""
WITH c AS ({CELL_TABLE_SQL}),
t AS ({COLUMN_TYPES_SQL}),
dl AS (SELECT upload_id, col_pos, bool_and(regexp_matches(value, '^\\d{{1,4}}-\\d{{1,2}}-\\d{{1,4}}$')) AS datelike
       FROM c GROUP BY upload_id, col_pos)
SELECT t.upload_id, t.col_pos, t.col_name,
       CASE WHEN lower(col_name) IN ('longitude', 'long', 'lon', 'latitude', 'lat') THEN 'dimension'
            WHEN inferred_type = 'string' AND non_null > 0 AND datelike THEN 'date'
            WHEN inferred_type = 'string' THEN 'dimension' ELSE 'measure' END AS role,
       CASE WHEN lower(col_name) IN ('longitude', 'long', 'lon') THEN 'longitude'
            WHEN lower(col_name) IN ('latitude', 'lat') THEN 'latitude' END AS geo
FROM t JOIN dl USING (upload_id, col_pos)
"""

UPLOAD_VALUE_COUNTS_SQL = f"""
WITH c AS ({CELL_TABLE_SQL}),
f AS (SELECT upload_id, col_pos, col_name, value, COUNT(*) AS count FROM c WHERE value IS NOT NULL
      GROUP BY upload_id, col_pos, col_name, value)
SELECT upload_id, col_pos, col_name, value, count,
       100.0 * count / MAX(count) OVER (PARTITION BY upload_id, col_pos) AS pct_of_max FROM f
"""

SPENDING_YEAR_TOTALS_SQL = f"""
WITH c AS ({CELL_TABLE_SQL}),
heads AS (SELECT upload_id FROM c GROUP BY upload_id
          HAVING list_sort(list(DISTINCT col_pos || ':' || col_name)) =
                 ['0:Table', '1:Breakdown', '2:Secondary_Breakdown', '3:Year', '4:Value', '5:Unit']),
rows AS (SELECT upload_id, line_no,
                MAX(CASE WHEN col_pos = 0 THEN value END) AS table_name,
                MAX(CASE WHEN col_pos = 3 THEN value END) AS year_text,
                MAX(CASE WHEN col_pos = 4 THEN value END) AS value_text
         FROM c WHERE upload_id IN (SELECT upload_id FROM heads) GROUP BY upload_id, line_no),
typed AS (SELECT table_name,
                 CASE WHEN regexp_matches(year_text, {_INT_RE}) THEN TRY_CAST(year_text AS BIGINT) END AS year,
                 CASE WHEN regexp_matches(trim(value_text), {_DEC_RE}) THEN TRY_CAST(trim(value_text) AS DOUBLE) END AS v
          FROM rows)
SELECT table_name, year::VARCHAR AS year_label, COALESCE(SUM(v), 0)::DOUBLE AS sum_value, COUNT(v) AS count_value
FROM typed WHERE year IS NOT NULL AND table_name IS NOT NULL GROUP BY 1, 2
"""

POINT_CELLS_SQL = f"""
WITH c AS ({CELL_TABLE_SQL}),
heads AS (SELECT upload_id FROM c GROUP BY upload_id
          HAVING list_sort(list(DISTINCT col_pos || ':' || col_name)) = ['0:label', '1:lat', '2:lon', '3:weight']),
p AS (SELECT upload_id, line_no,
             MAX(CASE WHEN col_pos = 1 AND regexp_matches(trim(value), {_DEC_RE}) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS lat,
             MAX(CASE WHEN col_pos = 2 AND regexp_matches(trim(value), {_DEC_RE}) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS lon,
             MAX(CASE WHEN col_pos = 3 AND regexp_matches(trim(value), {_DEC_RE}) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS w
      FROM c WHERE upload_id IN (SELECT upload_id FROM heads) GROUP BY upload_id, line_no)
SELECT floor(lat)::BIGINT AS cell_lat, floor(lon)::BIGINT AS cell_lon, COUNT(*) AS n,
       COALESCE(SUM(w), 0)::DOUBLE AS weight_sum
FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY 1, 2
"""

UPLOAD_PROFILE_SQL = f"""
WITH c AS ({CELL_TABLE_SQL}),
r AS ({COLUMN_ROLES_SQL}),
d AS (SELECT upload_id, col_pos, COUNT(DISTINCT value) AS distinct_values FROM c GROUP BY upload_id, col_pos),
n AS (SELECT upload_id, COUNT(DISTINCT line_no) AS rows FROM c GROUP BY upload_id)
SELECT r.upload_id, r.col_pos, r.col_name, r.role, d.distinct_values, n.rows
FROM r JOIN d USING (upload_id, col_pos) JOIN n USING (upload_id)
"""

REGION_NAMES_SQL = """
SELECT region_id, country_id, CASE WHEN p.key = 'name' THEN 'native' ELSE substr(p.key, 6) END AS lang,
       p.value AS name
FROM (SELECT region_id, country_id, unnest(props) AS p FROM regions)
WHERE (p.key = 'name' OR starts_with(p.key, 'name:')) AND p.value IS NOT NULL AND p.value <> ''
"""

POPULATION_TOTALS_SQL = f"""
WITH c AS ({CELL_TABLE_SQL}),
heads AS (SELECT upload_id FROM c GROUP BY upload_id
          HAVING list_sort(list(DISTINCT col_pos || ':' || col_name)) = ['0:region', '1:municipality', '2: population']),
p AS (SELECT upload_id, line_no, MAX(CASE WHEN col_pos = 0 THEN value END) AS region,
             MAX(CASE WHEN col_pos = 1 THEN value END) AS municipality,
             MAX(CASE WHEN col_pos = 2 AND regexp_matches(trim(value), {_INT_RE}) THEN TRY_CAST(trim(value) AS BIGINT) END) AS pop
      FROM c WHERE upload_id IN (SELECT upload_id FROM heads) GROUP BY upload_id, line_no),
names AS ({REGION_NAMES_SQL}),
ids AS (SELECT name, MIN(region_id) AS region_id FROM names GROUP BY name)
SELECT p.region, ids.region_id, COALESCE(SUM(pop), 0)::BIGINT AS population,
       COUNT(DISTINCT municipality) AS municipalities
FROM p LEFT JOIN ids ON p.region = ids.name WHERE p.region IS NOT NULL GROUP BY p.region, ids.region_id
"""


REPEATED_UPLOADS_SQL = """
WITH contents AS (
  SELECT upload_id, list((line_no, line) ORDER BY line_no) AS content
  FROM (SELECT DISTINCT upload_id, line_no, line FROM upload_lines) GROUP BY upload_id
), known AS (
  SELECT u.upload_id, u.file_name, c.content,
         first_value(u.upload_id) OVER (PARTITION BY c.content ORDER BY u.uploaded_at, u.upload_id) AS original_id
  FROM uploads u JOIN contents c ON u.upload_id = c.upload_id
)
SELECT upload_id, file_name, original_id, len(content) AS n_lines FROM known WHERE upload_id <> original_id
"""
