"""Splitting of CSV lines, against cells written by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablesmith.sources.lines import split_fields


# The lines are made up for the test.
@pytest.mark.parametrize("line, fields", [
    (",x,5", [None, "x", "5"]),
    ('1,ab"c,d"e,3', ["1", "abc,de", "3"]),
    ('"q"tail,2', ["qtail", "2"]),
    ('"a ""b"" c",x,', ['a "b" c', "x", None]),
    ('a"b,c', ['a"b', "c"]),
    (",", [None, None]),
    ('"' + "long, " * 20_000 + '",1', ["long, " * 20_000, "1"]),
])
def test_fields_of_a_line(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert got == fields
