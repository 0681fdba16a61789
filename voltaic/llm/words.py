"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A ``Texts`` holds a slice of a batch: its UTF-8 bytes laid end to end and the
offset at which each row starts.  Work on it is done for all rows together, so
the cost per row is small, and a slice has a bounded size however large the
batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
CHAIN = np.uint64(0xC2B2AE3D27D4EB4F)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Bytes of words between white space, and of words of letters, digits and non-ASCII characters (after lower-casing).
SPACED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def powers(n: int, base: int = BASE) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Texts:
    """Rows of a string column: ``data`` (bytes, A-Z in lower case if asked) and ``offsets`` (rows + 1)."""

    def __init__(self, column: pa.Array, lower: bool = True):
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
        self.data = LOWER[raw] if lower else raw
        self.offsets = at - at[0]

    def words(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of each row's first word (rows + 1)."""
        inside = kind[self.data]
        edge = np.ones(len(inside) + 1, dtype=bool)
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
        edge[self.offsets] = True
        at = np.flatnonzero(edge)
        keep = inside[at[:-1]]
        starts, ends = at[:-1][keep], at[1:][keep]
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each of the given words."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        values = BYTE_VALUE[self.data[within + np.repeat(starts, lengths)]] * powers(int(lengths.max()))[within]
        return mixed(np.add.reduceat(values, first))


def chained(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` neighbouring word hashes."""
    out = words[: len(words) - k + 1].copy()
    for i in range(1, k):
        out = out * CHAIN + words[i : len(words) - k + 1 + i]
    return mixed(out)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of about ``most`` bytes of ``text``; a longer text is a part of its own."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_string())
        offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1] if len(sizes) else [0]
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
