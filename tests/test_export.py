"""Exported CSV files hold every value unchanged, for Spark and for a plain CSV reader."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math

from tablesmith.plans.observations import working_table_export
from tablesmith.sources.export import export_csv, load_export
from tablesmith.tables import load

# Made-up texts that CSV readers and writers tend to change.
TEXTS = [None, "", " ", "  both ends  ", "\t", "a,b", '"', '""', 'say "hi"', "\\", "ends with \\", '\\"', "line\nbreak", "line\r\nbreak", "\r", "\n",
         "NA", "null", "NaN", "...", "#comment", "'", "﻿mark", "é中😀", "x" * 5000, "a/b:c=d%", "__HIVE_DEFAULT_PARTITION__", "A", "a"]
NUMBERS = [None, 0.1, -0.0, 1e-320, 1.7976931348623157e308, math.inf, -math.inf, math.nan, 123456789.123456789]


def _rows():
    start = dt.datetime(1890, 1, 1, 0, 0, 0, 1)
    return [(i, text, TEXTS[-1 - i], NUMBERS[i % len(NUMBERS)], None if i % 5 == 0 else start + dt.timedelta(days=3000 * i, microseconds=i), i % 2 == 0)
            for i, text in enumerate(TEXTS)]


def test_every_value_comes_back(spark, tmp_path):
    df = spark.createDataFrame(_rows(), "id long, kind string, `a note` string, x double, at timestamp, flag boolean")
    first = export_csv(df, str(tmp_path), "kind")
    second = export_csv(df, str(tmp_path), "kind")
    assert first != second
    for path in (first, second):
        back = load_export(spark, path, df.schema)
        assert back.dtypes == df.dtypes
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert len(glob.glob(f"{first}/*=*")) == len(TEXTS)
    # A reader that knows nothing of Spark: null and empty text look the same to it, all else is equal.
    plain = [row for file in glob.glob(f"{first}/*/*.csv") for row in csv.DictReader(open(file, newline="", encoding="utf-8"))]
    assert sorted((int(r["id"]), r["kind"], r["a note"]) for r in plain) == [(i, a or "", b or "") for i, a, b, *_ in _rows()]


def test_working_table_comes_back_once_per_id(spark, sf001, odd):
    for folder in (odd, sf001):
        table = load(spark, folder, "observations")
        back = working_table_export(spark, folder)
        assert back.dtypes == table.dtypes
        # Copies of a row are equal, so any of them may stay.
        rows = lambda df: df.select("obs_id", *[c for c in df.columns if c != "obs_id"])
        assert rows(back).exceptAll(rows(table)).count() == 0
        assert back.count() == table.select("obs_id").distinct().count() == working_table_export(spark, folder).count()
