"""Exporting a table as CSV files that other tools can read, and loading them without any change of value.

The files follow RFC 4180: UTF-8, a header, quotes doubled inside quoted fields.  An empty field is a
null, a quoted empty field is empty text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.text import quoted

#: Rows in a file at most.  Fields may hold line breaks, so a file can only be read by one task.
FILE_ROWS = 1_000_000
_FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "timeZone": "UTC", "dateFormat": "yyyy-MM-dd",
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_FOLDER = "__folder"


def folder_name(value: Column) -> Column:
    """A short folder name that differs for different texts, null and empty ones too."""
    readable = F.regexp_replace(F.substring(value, 1, 40), "[^A-Za-z0-9._-]+", "_")
    return F.when(value.isNull(), "none").otherwise(F.concat(readable, F.lit("-"), F.substring(F.md5(value.cast("binary")), 1, 16)))


def export_csv(df: DataFrame, path: str, by: str) -> str:
    """Write CSV files into a new folder below ``path``, a folder of its own for each value of ``by``; return the new folder.

    Earlier exports below ``path`` stay as they are, so that nobody who still reads them loses a file.
    Columns are numbers, texts, booleans, dates or timestamps.
    """
    target = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    df.withColumn(_FOLDER, folder_name(quoted(by).cast("string"))) \
        .write.options(**_FORMAT, maxRecordsPerFile=FILE_ROWS).partitionBy(_FOLDER).csv(target)
    return target


def load_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load all files of one export with the names and types of the exported table."""
    # The reader takes both kinds of empty field for the null value if that is empty, so it gets one that no text equals.
    return spark.read.schema(schema).options(**_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex, emptyValue="", mode="FAILFAST",
                                             recursiveFileLookup=True).csv(path)
