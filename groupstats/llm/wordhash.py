"""Vectorised word splitting and rolling hashes over Arrow string columns.

Everything works on the UTF-8 bytes of a block of documents at once, so a
word costs a few array operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP_BYTES = 1 << 19


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, _inverse(base)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            both = []
            for base in (self.base, self.inverse):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            self.up, self.down = both
        return self.up[:n], self.down[:n]


_BYTES = Powers(0x9E3779B97F4A7C15)
_WORDS = Powers(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Some consecutive rows of a string column, split into words."""

    first_row: int
    bytes: np.ndarray        # UTF-8 bytes of all rows
    row_bytes: np.ndarray    # where each row starts in bytes, and the end
    starts: np.ndarray       # first byte of each word
    ends: np.ndarray         # byte after each word
    row_words: np.ndarray    # first word of each row, and the end

    @property
    def rows(self) -> int:
        return len(self.row_words) - 1

    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.row_words))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        a = 0
        while a < len(out):
            low = self.starts[a]
            b = max(a + 1, int(np.searchsorted(self.ends, low + _STEP_BYTES)))
            part = self.bytes[low:self.ends[b - 1]]
            up, down = _BYTES.of(len(part) + 1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[part] * up[:-1], out=sums[1:])
            s, e = self.starts[a:b] - low, self.ends[a:b] - low
            out[a:b] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
            a = b
        return out


class SpanHash:
    """Hashes of any run of consecutive words in constant time each."""

    def __init__(self, words: np.ndarray):
        up, self.down = _WORDS.of(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start]
                   + (end - start).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def string_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Block]:
    """Split a string column into word blocks of about ``max_bytes``; a longer text is a block alone."""
    data, offsets = string_parts(column)
    a, rows = 0, len(offsets) - 1
    while a < rows:
        b = min(rows, max(a + 1, int(np.searchsorted(offsets, offsets[a] + max_bytes, side="right")) - 1))
        part = data[offsets[a]:offsets[b]]
        row_bytes = offsets[a:b + 1] - offsets[a]
        solid = ~_BLANK[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[row_bytes] = True
        before = np.zeros(len(part), dtype=bool)
        before[1:] = solid[:-1]
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        after = np.zeros(len(part), dtype=bool)
        after[:-1] = solid[1:]
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        yield Block(a, part, row_bytes, starts, ends, np.searchsorted(starts, row_bytes))
        a = b
