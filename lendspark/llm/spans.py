"""Words, lines and word windows of many texts at once, as numpy arrays.

Executors receive texts in Arrow batches.  A :class:`Chunk` is a run of rows of
such a batch whose text bytes lie next to each other, so words are found and
hashed with a few array operations per chunk instead of a Python step per word.
Hashes depend only on the bytes hashed, never on the chunk they were found in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Odd multipliers and byte values of two independent polynomial hashes.
_RANDOM = np.random.RandomState(20240229)
_BASE = [int(x) | 1 for x in _RANDOM.randint(1 << 60, 1 << 62, 2)]
_BYTE = _RANDOM.randint(1, 1 << 62, (2, 256)).astype(np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def byte_class(members: bytes) -> np.ndarray:
    """A table that is True at the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_WHITE = ~byte_class(WHITE_SPACE)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z


@dataclass
class Chunk:
    """Rows of a batch, the bytes of their texts, and where each text starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def words(self, member: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every maximal run of ``member`` bytes; a word never crosses rows."""
        n = len(self.data)
        inside = member[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:n]
        ends = inside
        ends[:-1] &= ~inside[1:] | edge[1:n]
        first = np.flatnonzero(starts)
        return first, np.flatnonzero(ends) + 1, self.row_of(first)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut batches into chunks of about ``size`` text bytes; a null text is an empty one."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield Chunk(batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    found = _POWERS.get(base)
    if found is None or len(found) < n:
        found = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        found[0] = 1
        np.multiply.accumulate(found, out=found)
        if n <= 4 * CHUNK_BYTES:
            _POWERS[base] = found
    return found


def _hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(_BASE[seed], n + 1)[:n], out=total[1:])
    back = _powers(pow(_BASE[seed], -1, 1 << 64), n + 1)
    return mix((total[ends] - total[starts]) * back[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte range; two seeds give independent hashes."""
    return _hash_ranges(_BYTE[seed][data], starts, ends, seed)


def hash_windows(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _hash_ranges(words, starts, starts + size, seed)


def row_key(*columns: str) -> Column:
    """A key of a document row made from what the row says, so that a job run again finds the same key.

    Rows that agree in these columns share the key; they get the same treatment.
    """
    return F.xxhash64(*[F.col(c) for c in columns])
