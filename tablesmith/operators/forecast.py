"""Forecasting many daily series at once: daily totals, seasonal differences, ARMA fits, levels.

Every series is reduced to one row per day before anything is ordered, so a
series holds at most one row per calendar day however many raw readings it
has; only then is it ordered (windows partitioned by series) or fitted (one
``applyInPandas`` call per series, running :mod:`tablesmith.operators.arima`).
Lags count rows, not days, as in the seasonal differencing the forecasts use.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith._shipping import ship_module
from tablesmith.functions.text import iso_date, nan_to_null, quoted
from tablesmith.operators import arima
from tablesmith.operators._common import as_list, require_columns, spread

ship_module(__name__)
ship_module(arima.__name__)

HISTORY = "history"
FORECAST = "forecast"


def daily_totals(df: DataFrame, keys: str | Sequence[str], date: str, value: str,
                 out_date: str = "day") -> DataFrame:
    """One row per key and valid day: ``total`` (sum of non-null values, null if none) and ``n_readings``.

    Text dates count only when exactly ``yyyy-MM-dd``; other rows are left out.
    Partial aggregation makes a hot series cost one row per partition and day.
    """
    keys = as_list(keys)
    require_columns(df, keys + [date, value])
    t = df.schema[date].dataType.typeName()
    d = iso_date(quoted(date)) if t == "string" else F.to_date(quoted(date))
    return df.select(*[quoted(k) for k in keys], d.alias(out_date), quoted(value).alias("__v")) \
        .where(F.col(out_date).isNotNull()) \
        .groupBy(*[quoted(k) for k in keys], out_date) \
        .agg(F.sum("__v").alias("total"), F.count(F.lit(1)).alias("n_readings"))


def fill_missing_days(daily: DataFrame, keys: str | Sequence[str], date: str = "day",
                      value: str = "total", fill: float = 0.0) -> DataFrame:
    """Add the days between each series' first and last day that have no row, with ``fill``."""
    keys = as_list(keys)
    span = daily.groupBy(*[quoted(k) for k in keys]).agg(F.min(date).alias("__lo"), F.max(date).alias("__hi"))
    days = span.select(*[quoted(k) for k in keys],
                       F.explode(F.sequence("__lo", "__hi", F.expr("interval 1 day"))).alias(date))
    return days.join(daily, on=keys + [date], how="left") \
        .withColumn(value, F.coalesce(quoted(value), F.lit(fill)))


def clean_daily_series(readings: DataFrame, series: str, day: str, value: str) -> DataFrame:
    """One row for every calendar day of each series: ``series, day, value, filled``.

    ``day`` is a date column.  Readings equal in series, day and value were sent twice and count once; the
    rest of a day is added up.  Days between known ones lie on the straight line between their neighbours
    and are marked ``filled``.  Missing values and days are ignored.
    """
    known = readings.select(quoted(series).alias("series"), quoted(day).alias("day"), nan_to_null(quoted(value)).alias("value")) \
        .dropna().distinct().groupBy("series", "day").agg(F.sum("value").alias("value"))
    # A series has one row per known day here, however many readings it has.
    after = Window.partitionBy("series").orderBy("day")
    steps = known.withColumns({"__day": F.lead("day").over(after), "__value": F.lead("value").over(after)}) \
        .withColumn("__days", F.coalesce(F.date_diff("__day", "day"), F.lit(1)))
    spread_out = steps.withColumn("__i", F.explode(F.sequence(F.lit(0), F.col("__days") - 1)))
    between = F.col("value") + (F.col("__value") - F.col("value")) * F.col("__i") / F.col("__days")
    return spread_out.select("series", F.date_add("day", F.col("__i")).alias("day"), F.when(F.col("__i") == 0, F.col("value")).otherwise(between).alias("value"),
                             (F.col("__i") > 0).alias("filled"))


def seasonal_difference(daily: DataFrame, keys: str | Sequence[str], date: str = "day",
                        value: str = "total", interval: int = 7) -> DataFrame:
    """``diff = value[i] - value[i - interval]`` per series in date order, counted in rows.

    The first ``interval`` rows of each series give no output; a null on
    either side gives a null difference.
    """
    keys = as_list(keys)
    w = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(date)
    return daily.select(*[quoted(k) for k in keys], date,
                        (quoted(value) - F.lag(quoted(value), interval).over(w)).alias("diff"),
                        F.row_number().over(w).alias("__rn")) \
        .where(F.col("__rn") > interval).drop("__rn")


def future_dates(daily: DataFrame, keys: str | Sequence[str], date: str = "day", steps: int = 30) -> DataFrame:
    """The ``steps`` consecutive days after each series' last day: ``keys..., step, day``."""
    keys = as_list(keys)
    last = daily.where(quoted(date).isNotNull()).groupBy(*[quoted(k) for k in keys]) \
        .agg(F.max(date).alias("__last"))
    return last.select(*[quoted(k) for k in keys],
                       F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "__last") \
        .select(*[quoted(k) for k in keys], F.col("step").cast("int").alias("step"),
                F.date_add("__last", F.col("step")).alias(date))


def inverse_difference(history: DataFrame, predicted: DataFrame, keys: str | Sequence[str],
                       interval: int = 7, date: str = "day", value: str = "total",
                       yhat: str = "yhat") -> DataFrame:
    """Levels from predicted seasonal differences: ``value[h] = yhat[h] + y[n + h - interval]``.

    Beyond one season the recursion feeds on its own output, so with
    ``phase = (h - 1) % interval`` each level is one of the last ``interval``
    observations plus a running sum of ``yhat`` over the steps of that phase.
    A null observation or prediction makes its level and all later levels of
    its phase null.  Series with fewer than ``interval`` observations give no rows.
    """
    keys = as_list(keys)
    kcols = [quoted(k) for k in keys]
    w_last = Window.partitionBy(*kcols).orderBy(F.col(date).desc())
    last = history.select(*kcols, date, quoted(value).alias("__y"),
                          F.row_number().over(w_last).alias("__rn"),
                          F.count(F.lit(1)).over(Window.partitionBy(*kcols)).alias("__n")) \
        .where((F.col("__rn") <= interval) & (F.col("__n") >= interval)) \
        .select(*kcols, (F.lit(interval) - F.col("__rn")).alias("__phase"), "__y")
    pred = predicted.select(*kcols, F.col("step").cast("int").alias("step"), quoted(yhat).alias("__yhat")) \
        .withColumn("__phase", (F.col("step") - 1) % interval)
    w = Window.partitionBy(*kcols, "__phase").orderBy("step") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = pred.withColumn("__sum", F.sum("__yhat").over(w)) \
        .withColumn("__nulls", F.count_if(F.col("__yhat").isNull()).over(w))
    out = acc.join(last, on=keys + ["__phase"], how="inner")
    return out.select(*kcols, "step",
                      F.when(F.col("__nulls") == 0, F.col("__y") + F.col("__sum")).alias("value"))


def _differences(values: np.ndarray, interval: int) -> np.ndarray:
    if len(values) <= interval:
        return np.zeros(0)
    d = values[interval:] - values[:-interval]
    return d[np.isfinite(d)]


def _spread(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Spread series over a fixed number of partitions; the grouped call reuses this partitioning."""
    return spread(daily, *keys)


def fit_series(daily: DataFrame, keys: str | Sequence[str], date: str = "day", value: str = "total",
               interval: int = 7, steps: int = 30, order: tuple[int, int] = (7, 1),
               min_differences: int = 60) -> DataFrame:
    """Fit ARMA(p, q) with a constant to each series' seasonal differences, in parallel.

    One row per series with at least ``min_differences`` differences: ``keys...,
    n_diff, ar, ma, const, sigma2, loglik, method, yhat`` where ``yhat`` holds
    the ``steps`` predicted differences.  Each series is one small task; the
    series are spread over the cluster by ``applyInPandas``.
    """
    keys = as_list(keys)
    p, q = order
    key_schema = ", ".join(f"`{k}` {daily.schema[k].dataType.simpleString()}" for k in keys)
    schema = (f"{key_schema}, n_diff long, ar array<double>, ma double, const double, sigma2 double, "
              f"loglik double, method string, yhat array<double>")

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date)
        y = pdf[value].to_numpy(dtype=float)
        d = _differences(y, interval)
        if len(d) < min_differences:
            return pd.DataFrame(columns=keys + ["n_diff", "ar", "ma", "const", "sigma2", "loglik",
                                                "method", "yhat"])
        fit = arima.fit_arma(d, p, q)
        pred = arima.forecast_arma(fit, steps)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n_diff=len(d), ar=[float(a) for a in fit["ar"]],
                   ma=float(fit["ma"][0]) if q else None, const=float(fit["const"]),
                   sigma2=float(fit["sigma2"]), loglik=float(fit["loglik"]), method=fit["method"],
                   yhat=[float(v) for v in pred])
        return pd.DataFrame([row])

    return _spread(daily.select(*[quoted(k) for k in keys], date, value), keys) \
        .groupBy(*[quoted(k) for k in keys]).applyInPandas(fit_one, schema)


def predicted_differences(fits: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """``keys..., step, yhat`` from :func:`fit_series` output."""
    keys = as_list(keys)
    return fits.select(*[quoted(k) for k in keys], F.posexplode("yhat").alias("__i", "yhat")) \
        .select(*[quoted(k) for k in keys], (F.col("__i") + 1).cast("int").alias("step"), "yhat")


def forecast(daily: DataFrame, keys: str | Sequence[str], date: str = "day", value: str = "total",
             interval: int = 7, steps: int = 30, order: tuple[int, int] = (7, 1),
             min_differences: int = 60, fill_gaps: bool = False) -> DataFrame:
    """History and forecast as two labelled series: ``keys..., kind, day, value``.

    History rows are the daily values.  Series with enough differences also
    get ``steps`` forecast rows on the days after their last day, each the
    predicted difference plus the value ``interval`` rows earlier.  Lags count
    rows; ``fill_gaps`` first adds the missing days with 0 so that they count
    calendar days.
    """
    keys = as_list(keys)
    if fill_gaps:
        daily = fill_missing_days(daily, keys, date, value, 0.0)
    kcols = [quoted(k) for k in keys]
    history = daily.select(*kcols, F.lit(HISTORY).alias("kind"), F.col(date).alias("day"),
                           quoted(value).cast("double").alias("value"))
    fits = fit_series(daily, keys, date, value, interval, steps, order, min_differences)
    levels = inverse_difference(daily, predicted_differences(fits, keys), keys, interval, date, value)
    days = future_dates(daily, keys, date, steps).withColumnRenamed(date, "day")
    ahead = levels.join(days, on=keys + ["step"], how="inner") \
        .select(*kcols, F.lit(FORECAST).alias("kind"), "day", "value")
    return history.unionByName(ahead)


def backtest(daily: DataFrame, keys: str | Sequence[str], date: str = "day", value: str = "total",
             interval: int = 7, holdout: int = 28, min_length: int = 400,
             order: tuple[int, int] = (7, 1)) -> DataFrame:
    """Hold out each series' last ``holdout`` days, forecast them from the rest, and score.

    Series need ``min_length`` daily values, all present.  Returns ``keys...,
    n_train, mae, mape`` (``mape`` over held-out days whose actual is not 0).
    """
    keys = as_list(keys)
    p, q = order
    key_schema = ", ".join(f"`{k}` {daily.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, n_train long, mae double, mape double"

    def score_one(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values(date)[value].to_numpy(dtype=float)
        if len(y) < min_length or not np.all(np.isfinite(y)):
            return pd.DataFrame(columns=keys + ["n_train", "mae", "mape"])
        train, actual = y[:-holdout], y[-holdout:]
        fit = arima.fit_arma(_differences(train, interval), p, q)
        dhat = arima.forecast_arma(fit, holdout)
        levels = list(train)
        for h in range(holdout):
            levels.append(dhat[h] + levels[len(train) + h - interval])
        pred = np.array(levels[len(train):])
        err = np.abs(actual - pred)
        nz = actual != 0
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n_train=len(train), mae=float(err.mean()),
                   mape=float(np.mean(err[nz] / np.abs(actual[nz]))) if nz.any() else None)
        return pd.DataFrame([row])

    return _spread(daily.select(*[quoted(k) for k in keys], date, value), keys) \
        .groupBy(*[quoted(k) for k in keys]).applyInPandas(score_one, schema)
