"""Text columns as UTF-8 byte arrays, with words and word hashes found by numpy.

Arrow stores a string column as one byte buffer plus offsets.  The functions
here read that buffer directly, so a batch of documents is lower-cased, cut
into words and hashed without a Python object per word.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20

# Byte classes.  Every byte of a non-ASCII character is 0x80 or higher.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Polynomial word hash modulo 2**64: an odd multiplier has an inverse, so the
# hash of any slice comes from two prefix sums.
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def give_back() -> None:
    """Return freed memory to the system; worker processes live on between tasks."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and one offset per row plus the end; null is empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``block_bytes``: first row, end row, bytes, offsets."""
    data, at = text_bytes(column)
    first, rows = 0, len(at) - 1
    while first < rows:
        end = int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1
        end = min(rows, max(first + 1, end))
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def words(data: np.ndarray, at: np.ndarray, in_word: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word number (plus the end)."""
    mask = np.zeros(len(data) + 2, bool)
    np.take(in_word, data, out=mask[1:-1])
    inside, before, after = mask[1:-1], mask[:-2].copy(), mask[2:].copy()
    edges = at[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte slice; the same bytes hash alike in every block."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_MULTIPLIER, len(data))[:len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def with_columns(schema: T.StructType, added: T.StructType) -> T.StructType:
    """``schema`` with ``added`` at its end; an input column of an added name is replaced."""
    return T.StructType([f for f in schema if f.name not in added.names] + list(added))


def append(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with the columns of :func:`with_columns`."""
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in added}
    return pa.RecordBatch.from_arrays([*kept.values(), *added.values()], names=[*kept, *added])


def bounded_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with Arrow batches kept to a few megabytes so that Python workers stay small."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return docs


def map_text(docs: DataFrame, added: str, run) -> DataFrame:
    """``docs`` with columns (a DDL string) that ``run(batch) -> dict`` computes per Arrow batch."""
    fields = T.StructType.fromDDL(added)

    def each(batches):
        for batch in batches:
            yield append(batch, run(batch))
        give_back()

    return bounded_batches(docs).mapInArrow(each, with_columns(docs.schema, fields))
