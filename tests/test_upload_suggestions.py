"""Chart suggestions, header-only uploads and repeated uploads, on small uploads made up for the test."""

from __future__ import annotations

import datetime

import pytest

from tablesmith import roles
from tablesmith.plans import uploads as up
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        1: ["date,value,series", "2020-01-02,5,a", "2020-01-03,,b"],
        2: ["label,lat,lon,weight", "x,1,2,3"],
        3: ["lat,lon", "1,2"],
        4: ["name,note"],                       # no data line: both columns are measures without values
        5: ["value,value", "1,2", "3,4,5"],     # two columns of one name; a long line
        6: [""],                                # no header
        7: ["date,value,series", "2020-01-02,5,a", "2020-01-03,,b"],
        8: ["date,value,series", "2020-01-02,5,a", "2020-01-03,,B"],
        9: ["date,value,series", "2020-01-03,,b", "2020-01-02,5,a"],
    }
    path = tmp_path_factory.mktemp("uploads")
    rows = [(u, i, line) for u, lines in texts.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows + rows[1:3], "upload_id long, line_no int, line string").repartition(3).write.parquet(f"{path}/upload_lines.parquet")
    at = lambda u: datetime.datetime(2024, 1, 1 + (u % 7))  # 7 came before 1
    spark.createDataFrame([(u, f"f{u}.csv", at(u)) for u in [*texts, 10]], "upload_id long, file_name string, uploaded_at timestamp") \
        .write.parquet(f"{path}/uploads.parquet")
    return str(path)


def test_charts_follow_from_roles(spark, folder):
    got = {}
    for r in up.upload_chart_suggestions(spark, folder).collect():
        got.setdefault(r.upload_id, set()).add(r.chart)
    one, two = {"histogram", "box"}, {"histogram", "box", "scatter", "bubble", "histogram_2d"}
    sheet = one | {"bar", "pie", "line"}
    assert got == {1: sheet, 2: one | {"bar", "pie", "bubble_map", "density_map", "scatter_map"}, 4: two, 5: two, 7: sheet, 8: sheet, 9: sheet}


def test_uploads_without_data_lines_keep_their_columns(spark, folder):
    profile = {(r.upload_id, r.col_pos): (r.col_name, r.role, r.distinct_values, r.rows) for r in up.upload_profile(spark, folder).collect()}
    assert profile[4, 0] == ("name", "measure", 0, 0) and profile[4, 1] == ("note", "measure", 0, 0)
    assert profile[5, 1] == ("value", "measure", 1, 1) and not any(u == 6 for u, _ in profile)
    types = {(r.upload_id, r.col_name): (r.non_null, r.inferred_type) for r in up.upload_schema_inference(spark, folder).collect()}
    assert types[4, "name"] == (0, "double") and types[1, "date"] == (2, "string")


def test_repeated_uploads_name_the_earliest(spark, folder, sf001):
    got = up.reuploaded_files(spark, folder).collect()
    assert [tuple(r) for r in got] == [(1, "f1.csv", 7, 3)]
    assert_same(up.reuploaded_files(spark, sf001), duck(sf001), up.REPEATED_UPLOADS_SQL)


def test_wrong_roles_raise(spark):
    df = spark.createDataFrame([("a", 1.0, "2020-01-01")], "name string, amount double, day string")
    roles.require_chart_roles(df, "bar", ["name", "amount"])
    roles.require_chart_roles(df, "line", ["day", "amount"])
    with pytest.raises(ValueError, match=r"needs 2 measures; got name \(dimension\), amount \(measure\)"):
        roles.require_chart_roles(df, "scatter", ["name", "amount"])
    with pytest.raises(ValueError, match="unknown chart"):
        roles.require_chart_roles(df, "radar", ["name"])


def test_columns_of_places(spark):
    texts = {1: ["XA", "Alba", None, "x"], 2: ["Alba", "Borga"], 3: ["x", "y", "Alba"], 4: ["Borga", "Borga"]}
    cells = [(u, 1, "place", v) for u, values in texts.items() for v in values] + [(2, 0, "code", "XA"), (2, 0, "code", "XB"), (4, 2, "other", "Borga")]
    df = spark.createDataFrame(cells, "upload_id long, col_pos int, col_name string, value string")
    names = [("countries", "Alba"), ("countries", "XA"), ("countries", "XB"), ("regions", "Borga"), ("regions", "Alba"), ("regions", "Borga")]
    got = up.location_columns(df, spark.createDataFrame(names, "gazetteer string, name string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "place", "countries", 3, 2), (2, 0, "code", "countries", 2, 2), (4, 1, "place", "regions", 2, 2)]
