"""CSV files delivered as a table of lines: ``(upload_id, line_no, line)``.

Uploaded files arrive as one row per line, so thousands of files are parsed
by one Spark job instead of one reader per file.  Parsing follows the usual
CSV reader rules:

* a line loses one trailing ``\\r``; line 0 (the header) also a leading U+FEFF;
* repeated ``(upload_id, line_no)`` rows count once, and empty lines are skipped;
* fields split at commas outside double quotes; quotes are removed and ``""`` reads as ``"``;
* a field that is empty or a missing-value token (``NA``, ``N/A``, ``null``...) is null;
* data lines with more fields than the header are dropped (and can be quarantined),
  shorter ones are padded with nulls.

Splitting is one regular expression evaluated in the JVM; possessive
quantifiers keep very long quoted fields linear and free of deep recursion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import NULL_TOKENS

# One CSV field after its comma: quoted stretches with "" escapes and bare text, in any order.
# A quote that never closes is an ordinary character.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"|[^,"]++|")*+)'


def _raw_fields(text: Column) -> Column:
    """Field texts as written.  Every field starts at a comma; the first one gets its own here."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(f, r'"((?:[^"]++|"")*+)"', "$1")
    return F.regexp_replace(inner, '""', '"')


def split_fields(text: Column) -> Column:
    """Array of unquoted field texts (nulls for empty fields and missing-value tokens)."""
    return F.transform(_raw_fields(text), lambda f: F.when(~_unquote(f).isin(*NULL_TOKENS), _unquote(f)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """``(upload_id, line_no, fields, n_fields)`` for each distinct non-empty line."""
    distinct = lines.dropDuplicates(["upload_id", "line_no"])
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 0, F.regexp_replace(text, r"\A\x{FEFF}", "")).otherwise(text)
    parsed = distinct.select("upload_id", "line_no", text.alias("text")).where(F.col("text") != "")
    return parsed.select(
        "upload_id", "line_no",
        split_fields(F.col("text")).alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def header_names(lines: DataFrame) -> DataFrame:
    """Header field texts as written (missing-value tokens kept), one row per upload."""
    distinct = lines.where(F.col("line_no") == 0).dropDuplicates(["upload_id", "line_no"])
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), r"\A\x{FEFF}", "")
    return distinct.where(text != "").select("upload_id", F.transform(_raw_fields(text), _unquote).alias("header"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines joined to their upload's header: ``upload_id, line_no, fields, n_fields, header, n_header``.

    Uploads without a header line give no rows.  The join is on ``upload_id``;
    the header side has one row per upload, and adaptive execution splits a
    skewed upload's lines across tasks.
    """
    parsed = parse_lines(lines)
    heads = header_names(lines).withColumn("n_header", F.size("header"))
    return parsed.where(F.col("line_no") > 0).join(heads, "upload_id", "inner")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's, with the loader's reason."""
    d = data_lines(lines).where(F.col("n_fields") != F.col("n_header"))
    return d.select(
        "upload_id", "line_no", F.col("n_fields").cast("int").alias("n_fields"),
        F.col("n_header").cast("int").alias("n_header"),
        F.when(F.col("n_fields") > F.col("n_header"), F.lit("too_many")).otherwise(F.lit("too_few"))
        .alias("reason"))


def kept_lines(lines: DataFrame) -> DataFrame:
    """Data lines the loader keeps (no more fields than the header)."""
    return data_lines(lines).where(F.col("n_fields") <= F.col("n_header"))


def cells(lines: DataFrame) -> DataFrame:
    """One row per kept data line and header position: ``upload_id, line_no, col_pos, col_name, value``."""
    kept = kept_lines(lines)
    cell = F.inline(F.transform(F.col("header"), lambda h, i: F.struct(
        i.cast("int").alias("col_pos"), h.alias("col_name"), F.get(F.col("fields"), i).alias("value"))))
    return kept.select("upload_id", "line_no", cell)


def sheet(lines: DataFrame, names: Sequence[str], out_names: Sequence[str] | None = None) -> DataFrame:
    """Kept data lines of uploads whose header is exactly ``names``, one text column per name.

    Selecting fields by position avoids building the long cell table for a
    known sheet shape.
    """
    out_names = list(out_names or names)
    kept = kept_lines(lines).where(F.col("header") == F.array(*[F.lit(n) for n in names]))
    return kept.select("upload_id", "line_no",
                       *[F.get(F.col("fields"), i).alias(o) for i, o in enumerate(out_names)])
