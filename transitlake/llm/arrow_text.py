"""Texts of an Arrow column as NumPy arrays: blocks of rows, words, span hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
"""Rows are worked on in blocks of about this much text; one longer row is a block.
The arrays over a block take up to a hundred times its size."""

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""The bytes that part words."""

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
"""Lower-cases A-Z in UTF-8 bytes and leaves all others."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``size`` bytes; nulls stay."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and where each begins and the last ends.
    Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; a word never crosses two rows."""
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[:1] = 1
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, 1 << 64))
        have += more
    return out


class SpanHashes:
    """64-bit hashes of any span of a sequence, each in constant time.

    Equal spans have equal hashes wherever they stand.  The hash is a polynomial
    over random values, taken from running sums.
    """

    def __init__(self, values: np.ndarray):
        """``values``: bytes, or 64-bit hashes of words."""
        v = _BYTE_VALUES[values] if values.dtype == np.uint8 else values
        n = len(v)
        if not hasattr(SpanHashes, "_up") or len(SpanHashes._up) <= n:
            SpanHashes._up, SpanHashes._down = _powers(_BASE, n + n // 4 + 1), _powers(_INVERSE, n + n // 4 + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(v * SpanHashes._up[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * SpanHashes._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` values, by start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size : size + n] - self.sums[:n]) * SpanHashes._down[:n])
