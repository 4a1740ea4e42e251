"""Number arrays that travel between tasks as binary values, a few large rows instead of millions of small ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a mark table: 16 MB, however many values it marks.
MARK_BITS = 1 << 27
#: Text that gives one bucket its entries, in bytes.
BUCKET_BYTES = 1 << 24


def bucket_count(docs: DataFrame, text: str) -> int:
    """How many buckets the entries of all texts should be dealt to; grows with the texts."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(1, -(-size // BUCKET_BYTES))


def dealt(hashes: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Deal entries to buckets by their unsigned 64-bit hashes: one row for each bucket that gets any.

    Each column becomes a binary value with the bytes of its entries.
    """
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first, len(order)).astype(np.int64)

    def binary(values: np.ndarray) -> pa.Array:
        data = np.ascontiguousarray(values[order])
        offsets = (ends * data.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(used), *map(binary, columns.values())], ["bucket", *columns])


def gathered(group: pa.Table, column: str, kind: type) -> np.ndarray:
    """The entries of one column over all rows of a bucket."""
    parts = [np.frombuffer(value.as_buffer(), dtype=kind) for value in group.column(column) if value.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def marks_of(hashes: DataFrame, column: Column) -> np.ndarray:
    """A table of MARK_BITS bits with the bits of all hashed values set, as bytes.

    It comes to the driver, at 16 MB whatever the number of values.  A value that isn't among
    them has its bit set only by chance.
    """
    place = F.pmod(column, F.lit(MARK_BITS)) + 1
    rows = hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator()
    marks = np.zeros(MARK_BITS // 8, dtype=np.uint8)
    for bucket, bits in rows:
        marks[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes have their bits set."""
    place = (hashes % np.uint64(MARK_BITS)).astype(np.int64)
    return marks[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal hashes."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return hashes[first], np.add.reduceat(counts[order], first, dtype=counts.dtype) if len(first) else counts[:0]
