"""Forecasting jobs over daily series: meter readings, the working table, uploaded sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.text import iso_date, nan_to_null, parse_period
from tablesmith.operators import forecast as fc
from tablesmith.plans.uploads import upload_daily_series
from tablesmith.storage import save_table, table_path
from tablesmith.tables import load

INTERVAL = 7


def readings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per series from raw readings (re-sent readings included)."""
    return fc.daily_totals(load(spark, folder, "readings"), "series", "day", "value")


def daily_series_totals(spark: SparkSession, folder: str) -> DataFrame:
    return readings_daily(spark, folder).select("series", "day", "total", "n_readings")


def daily_series_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with re-sent readings counted once and missing days filled, so that seven rows are a week."""
    readings = load(spark, folder, "readings").withColumn("day", parse_period("day"))
    return save_table(fc.clean_daily_series(readings, "series", "day", "value"), table_path(spark, "clean_daily_series", folder))


def seasonal_difference(spark: SparkSession, folder: str) -> DataFrame:
    return fc.seasonal_difference(readings_daily(spark, folder), "series", "day", "total", INTERVAL)


def future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return fc.future_dates(readings_daily(spark, folder), "series", "day", 30)


def arima_fits(spark: SparkSession, folder: str, steps: int = 30) -> DataFrame:
    return fc.fit_series(readings_daily(spark, folder), "series", "day", "total", INTERVAL, steps)


def arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fc.predicted_differences(arima_fits(spark, folder), "series")


def arima_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return arima_fits(spark, folder).select("series", "ar", "ma", "const", "sigma2", "loglik")


def daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every series 30 days ahead and save history and forecast together."""
    # A forecast reads its daily values several times; saved, they are added up only once.
    daily = save_table(readings_daily(spark, folder), table_path(spark, "daily_forecast_days", folder))
    out = fc.forecast(daily, "series", "day", "total", INTERVAL, 30)
    return save_table(out, table_path(spark, "daily_forecast", folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return fc.backtest(readings_daily(spark, folder), "series", "day", "total", INTERVAL,
                       holdout=28, min_length=400)


def observation_daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's daily amount (missing days as 0) forecast two weeks ahead."""
    obs = load(spark, folder, "observations")
    daily = obs.select("source", iso_date(F.col("period")).alias("day"),
                       nan_to_null(F.col("amount")).alias("amount")) \
        .where(F.col("day").isNotNull()) \
        .groupBy("source", "day").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))
    daily = save_table(daily, table_path(spark, "observation_daily_forecast_days", folder))
    return fc.forecast(daily, "source", "day", "total", INTERVAL, 14, fill_gaps=True)


def upload_series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each uploaded daily sheet 30 days ahead and save history and forecast."""
    daily = save_table(upload_daily_series(load(spark, folder, "upload_lines")), table_path(spark, "upload_series_forecast_days", folder))
    out = fc.forecast(daily, "upload_id", "day", "total", INTERVAL, 30)
    return save_table(out, table_path(spark, "upload_series_forecast", folder))


# ---- the same results stated in SQL (DuckDB dialect), used as test oracles --------------------

_ISO_DAY = "CASE WHEN regexp_matches(day, '^\\d{4}-\\d{2}-\\d{2}$') THEN TRY_CAST(day AS DATE) END"

DAILY_TOTALS_SQL = f"""
SELECT series, d AS day, SUM(value) AS total, COUNT(*) AS n_readings
FROM (SELECT series, {_ISO_DAY} AS d, value FROM readings) WHERE d IS NOT NULL
GROUP BY series, d
"""

WEEKLY_DIFFERENCES_SQL = f"""
SELECT series, day, diff FROM (
  SELECT series, day, total - LAG(total, 7) OVER (PARTITION BY series ORDER BY day) AS diff,
         row_number() OVER (PARTITION BY series ORDER BY day) AS rn
  FROM ({DAILY_TOTALS_SQL})) WHERE rn > 7
"""

NEXT_DAYS_SQL = f"""
SELECT series, step::INT AS step, (last + step::INT) AS day
FROM (SELECT series, MAX(day) AS last FROM ({DAILY_TOTALS_SQL}) GROUP BY series), range(1, 31) r(step)
"""
