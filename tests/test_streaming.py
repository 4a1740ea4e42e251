"""Streaming jobs: restarts neither lose nor repeat rows, and results equal a brute-force pass."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesmith.sources import lines as csvlines
from tablesmith.streaming.daily_totals import stream_daily_totals
from tablesmith.streaming.upload_ingest import ingest_uploads
from tablesmith.streaming.value_counts import stream_value_counts


def _write(folder: str, i: int, table: pa.Table) -> None:
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def _readings_batches():
    # Made-up readings: series, day text, value, arrival; includes bad days, nulls and a very late reading.
    t0 = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    rows = []
    rid = 0
    for k in range(120):
        day = (datetime.date(2020, 1, 1) + datetime.timedelta(days=k)).isoformat()
        for s in ("a", "b"):
            rid += 1
            rows.append((rid, s, day, float(k) if k % 11 else None, t0 + datetime.timedelta(days=k, hours=rid % 5)))
    rid += 1
    rows.append((rid, "a", "2020-01-05", 99.0, t0 + datetime.timedelta(days=119, hours=23)))  # too late
    rid += 1
    rows.append((rid, "b", "05.01.2020", 1.0, t0 + datetime.timedelta(days=50)))  # not yyyy-MM-dd
    rid += 1
    rows.append((rid, "b", "2020-02-20", 7.0, t0 + datetime.timedelta(days=100)))  # late but within 60 days
    rows.sort(key=lambda r: (r[4], r[0]))
    return [rows[:100], rows[100:180], rows[180:]]


def _readings_table(rows):
    return pa.table({
        "reading_id": pa.array([r[0] for r in rows], pa.int64()),
        "series": [r[1] for r in rows], "day": [r[2] for r in rows],
        "value": pa.array([r[3] for r in rows], pa.float64()),
        "recorded_at": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })


def _brute_daily(rows, max_late=60):
    latest = None
    totals = {}
    for rid, s, day, value, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        try:
            d = datetime.date.fromisoformat(day) if len(day) == 10 and day[4] == "-" else None
        except ValueError:
            d = None
        if d is None:
            continue
        if latest is None or d >= latest - datetime.timedelta(days=max_late):
            tot, n = totals.get((s, d), (None, 0))
            if value is not None:
                tot = (tot or 0.0) + value
            totals[(s, d)] = (tot, n + 1)
        latest = d if latest is None else max(latest, d)
    return {k: v for k, v in totals.items()}


@pytest.mark.parametrize("times", [(1000, 2000, 3000), (1000, 1000, 1000), (3000, 2000, 1000)], ids=["in order", "together", "reversed"])
def test_daily_totals_stream_restarts(spark, times):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    batches = _readings_batches()
    schema = "reading_id long, series string, day string, value double, recorded_at timestamp"
    _write(src, 0, _readings_table(batches[0]))
    _write(src, 1, _readings_table(batches[1]))
    for i, t in enumerate(times[:2]):  # files are taken in order of their modification times
        os.utime(os.path.join(src, f"part-{i:03d}.parquet"), (t, t))
    stream_daily_totals(spark, src, schema, out, max_files_per_trigger=1).count()
    _write(src, 2, _readings_table(batches[2]))
    os.utime(os.path.join(src, "part-002.parquet"), (times[2], times[2]))
    result = stream_daily_totals(spark, src, schema, out, max_files_per_trigger=1)
    got = {(r.series, r.day): (r.total, r.n_readings) for r in result.collect()}
    want = _brute_daily([r for b in batches for r in b])
    assert got == want
    assert got[("a", datetime.date(2020, 1, 5))][1] == 1  # the very late copy was dropped
    assert got[("b", datetime.date(2020, 2, 20))][1] == 2  # late within the limit still counts


def test_upload_ingest_holds_lines_until_the_header(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "upload_lines.parquet")).toPandas()
    first = lines[lines.line_no > 0]
    second = lines[lines.line_no == 0]
    third = lines.sample(frac=0.3, random_state=1)  # copies arriving again, later
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    schema = pa.schema([("upload_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())])
    _write(src, 0, pa.Table.from_pandas(first, schema=schema, preserve_index=False))
    got_early = ingest_uploads(spark, src, out, max_files_per_trigger=1).count()
    assert got_early == 0
    _write(src, 1, pa.Table.from_pandas(second, schema=schema, preserve_index=False))
    ingest_uploads(spark, src, out, max_files_per_trigger=1).count()
    _write(src, 2, pa.Table.from_pandas(third, schema=schema, preserve_index=False))
    streamed = ingest_uploads(spark, src, out, max_files_per_trigger=1)
    batch = csvlines.cells(spark.createDataFrame(lines))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_value_counts_ignore_redeliveries(spark, data_dir):
    obs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "observations.parquet"))
    pdf = obs.select("obs_id", "source", "sector", "country", "unit").toPandas()
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    half = len(pdf) // 2
    parts = [pdf.iloc[:half], pdf.iloc[half:], pdf.iloc[: half // 2]]
    schema = "obs_id long, source string, sector string, country string, unit string"
    cols = ["source", "sector", "country", "unit"]
    _write(src, 0, pa.Table.from_pandas(parts[0], preserve_index=False))
    stream_value_counts(spark, src, schema, "obs_id", cols, out, max_files_per_trigger=1).count()
    for i in (1, 2):
        _write(src, i, pa.Table.from_pandas(parts[i], preserve_index=False))
    got = stream_value_counts(spark, src, schema, "obs_id", cols, out, max_files_per_trigger=1)
    distinct = obs.select("obs_id", *cols).dropDuplicates(["obs_id"])
    want = distinct.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols]))) \
        .where(F.col("value").isNotNull()).groupBy("column", "value").count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
