"""Words, lines and their hashes for many texts at once, with numpy over the UTF-8 bytes of an Arrow column.

Spark splits the rows over tasks; these helpers only turn one Arrow batch into
arrays.  A word is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts handled together; one longer text is a chunk of its own

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15 | 1
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _steps(n: int) -> np.ndarray:
    """Powers of the hash's multiplier, and of its inverse, up to n."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        table = np.full((2, size), 1, dtype=np.uint64)
        table[0, 1:], table[1, 1:] = _STEP, pow(_STEP, -1, 1 << 64)
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


class Texts:
    """Some consecutive texts of a column: their bytes, and where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        self.rows = len(bounds) - 1

    def runs(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every run of bytes between gaps; a run never crosses the end of a text."""
        n = len(self.data)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            return none, none, none
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.bounds] = True
        inside = ~gap
        starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], gap[:-1]))))
        ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((gap[1:], [True])))) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
        steps = _steps(len(self.data))
        values = _BYTE_VALUES[_LOWER[self.data] if lower else self.data] * steps[0, : len(self.data)]
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.add.accumulate(values)))
        return mix((sums[ends] - sums[starts]) * steps[1, starts])

    def per_row(self, rows: np.ndarray) -> np.ndarray:
        """How many of the given row numbers fall on each row."""
        return np.bincount(rows, minlength=self.rows).astype(np.int64)


def texts(column: pa.Array) -> Iterator[Texts]:
    """The column in chunks of about CHUNK_BYTES; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(rows[:n] == rows[width - 1 :])
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + hashes[first + k]
    return mix(total), first


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from all rows' values in a row and the number of values of each row."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
