"""Parsing of values as users type them: numbers, dates and missing-value tokens.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?\d+$"
# An optionally signed decimal number with optional fraction and exponent: 12, -1.5, 3.2e4, .5
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Date-like text used to classify a text column as a date: three digit runs joined by '-'.
DATE_LIKE_PATTERN = r"^\d{1,4}-\d{1,2}-\d{1,4}$"
# Exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Cell texts a CSV reader treats as missing (the pandas default list of NA markers).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Texts read as booleans by type inference.
BOOLEAN_TOKENS = ("True", "False", "TRUE", "FALSE", "true", "false")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A column by exact name, even when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that missing values have one representation."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def trim_spaces(c: Column | str) -> Column:
    return F.btrim(col_of(c), F.lit(" "))


def tidy_spaces(c: Column | str) -> Column:
    """Text without spaces at its ends and with single spaces inside."""
    return F.regexp_replace(trim_spaces(c), " {2,}", " ")


def is_integer_text(c: Column | str) -> Column:
    return trim_spaces(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    return trim_spaces(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Text to double when, trimmed of spaces, it is a decimal number; else null.

    Tokens such as ``C``, ``.``, ``...``, ``NA`` and empty text give null instead
    of failing the job.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Text to long when, trimmed of spaces, it is an optionally signed integer; else null."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def null_tokens_to_null(c: Column | str) -> Column:
    """Null for a cell that is empty or exactly one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def iso_date(c: Column | str) -> Column:
    """Date for text that is exactly yyyy-MM-dd and a real calendar day; else null."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


_YMD = r"^(\d{4})[-/. ](\d{1,2})[-/. ](\d{1,2})$"
_DMY = r"^(\d{1,2})[-/. ](\d{1,2})[-/. ](\d{2}|\d{4})$"
_MDY = r"^(\d{1,2})[-/. ](\d{1,2})[-/. ](\d{2}|\d{4})$"


def _full_year(y: Column, pivot: int) -> Column:
    """Two-digit years below ``pivot`` are 20yy, the rest 19yy; four digits pass."""
    yi = y.cast("int")
    return (
        F.when(F.length(y) == 2, F.when(yi < pivot, yi + 2000).otherwise(yi + 1900))
        .otherwise(yi)
    )


def _make(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws(
        "-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0")
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_period(c: Column | str, order: str = "auto", year_pivot: int = 69) -> Column:
    """Calendar date from text typed as three digit runs joined by ``-``, ``/``, ``.`` or space.

    ``order="auto"`` reads year-month-day when the first run has four digits and
    day-month-year otherwise.  ``"dmy"``, ``"mdy"`` and ``"ymd"`` force one order.
    Two-digit years below ``year_pivot`` are in the 2000s, others in the 1900s.
    Impossible dates (2019-13-45, 31.02.2020) and any other text give null.
    """
    t = trim_spaces(c)

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    ymd = _make(grp(_YMD, 1), grp(_YMD, 2), grp(_YMD, 3))
    dmy = _make(_full_year(grp(_DMY, 3), year_pivot), grp(_DMY, 2), grp(_DMY, 1))
    mdy = _make(_full_year(grp(_MDY, 3), year_pivot), grp(_MDY, 1), grp(_MDY, 2))
    if order == "ymd":
        return F.when(t.rlike(_YMD), ymd)
    if order == "dmy":
        return F.when(t.rlike(_DMY), dmy)
    if order == "mdy":
        return F.when(t.rlike(_MDY), mdy)
    if order != "auto":
        raise ValueError(f"unknown date order {order!r}")
    return F.when(t.rlike(_YMD), ymd).when(t.rlike(_DMY), dmy)


#: English month names, in order; their first three letters are accepted too.
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")
_DAY, _MONTH, _YEAR, _BETWEEN = r"(\d{1,2})", r"([A-Za-z]{3,9})", r"(\d{4}|\d{2})", r"[-/., ]{1,2}"


def parse_named_date(c: Column | str, order: str = "dmy", year_pivot: int = 69) -> Column:
    """Calendar date from text with an English month name: ``2 Apr 2021``, ``April-02-2021``, ``2021/Apr/2``.

    ``order`` is ``dmy``, ``mdy`` or ``ymd``, as the whole file has it.  Text in another order, impossible
    dates and months in digits give null.
    """
    if sorted(order) != ["d", "m", "y"]:
        raise ValueError(f"unknown date order {order!r}")
    pattern = "^" + _BETWEEN.join({"d": _DAY, "m": _MONTH, "y": _YEAR}[part] for part in order) + "$"
    t = trim_spaces(c)
    day, name, year = (F.regexp_extract(t, pattern, order.index(part) + 1) for part in "dmy")
    spellings = [(text, i) for i, month in enumerate(MONTHS, 1) for text in dict.fromkeys((month, month[:3]))]
    number = F.try_element_at(F.create_map(*[F.lit(x) for pair in spellings for x in pair]), F.lower(name))
    return F.when(t.rlike(pattern), _make(_full_year(year, year_pivot), number.cast("string"), day))


#: The characters that windows-1252 has at the bytes 0x80 to 0x9F; five of these bytes have none.
_WINDOWS = {0x80 + i: c for i, c in enumerate("€\0‚ƒ„…†‡ˆ‰Š‹Œ\0Ž\0\0‘’“”•–—˜™š›œ\0žŸ") if c != "\0"}


def windows_text(c: Column | str) -> Column:
    """Text of a windows-1252 file that was read as ISO-8859-1: the same but for the bytes 0x80 to 0x9F."""
    return F.translate(col_of(c), "".join(map(chr, _WINDOWS)), "".join(_WINDOWS.values()))
