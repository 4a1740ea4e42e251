"""What the corpus operators share: saved intermediate tables, task code on executors, word splitting."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.storage import work_dir

#: White space between words: the space and the characters tab to carriage return.
WORD_SPACES = " \t\n\x0b\x0c\r"
WORD_SPLIT = "[ \\t-\\r]++"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_shipped: set[str] = set()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    The files cut the lineage: a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    top = Path(__file__).resolve().parents[1]
    target = Path(tempfile.mkdtemp(prefix="tablesmith-code-")) / "tablesmith_code.zip"
    with zipfile.ZipFile(target, "w") as z:
        for p in sorted(top.rglob("*.py")):
            z.write(p, p.relative_to(top.parent))
    sc.addPyFile(str(target))
    _shipped.add(sc.applicationId)


def set_aside(df: DataFrame, *added: str) -> tuple[DataFrame, dict[str, str]]:
    """Make way for columns about to be added: an own column ``score`` becomes ``score_before``, so both stay.

    Returns the table and the new names by old name.
    """
    names, taken = {}, {*df.columns, *added}
    for column in df.columns:
        if column in added:
            name = f"{column}_before"
            while name in taken:
                name += "_before"
            names[column] = name
            taken.add(name)
    return (df.withColumnsRenamed(names) if names else df), names


def own_columns(columns: list[str], names: dict[str, str]) -> list[Column]:
    """The columns that a table had before :func:`set_aside`, under their old names."""
    return [F.col(names[c]).alias(c) if c in names else F.col(c) for c in columns]


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A to Z and no others."""
    return F.translate(text, UPPER_ASCII, UPPER_ASCII.lower())


def crc32_of_id(column: str) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary"))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's start in it (one more at the end)."""
    texts = texts.fill_null("")
    kind, width = (texts, np.int64) if pa.types.is_large_string(texts.type) else (texts.cast(pa.string()), np.int32)
    offsets = np.frombuffer(kind.buffers()[1], dtype=width)[kind.offset:kind.offset + len(kind) + 1].astype(np.int64)
    data = kind.buffers()[2]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices with at most so many bytes in a text column, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most)))
            yield batch.slice(start, end - start)
            start = end
