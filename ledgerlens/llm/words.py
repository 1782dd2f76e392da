"""Words of Arrow text columns as NumPy arrays.

The functions work on UTF-8 bytes: word boundaries are ASCII characters in
every operator here, so no text is decoded.  A word is a span of bytes, and
its hash is a difference of prefix sums, which also gives the hash of any part
of a word at the same cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)

#: Bytes of letters, digits and every character beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: All but space and the controls tab to carriage return.
VISIBLE_BYTES = np.ones(256, bool)
VISIBLE_BYTES[[0x20, *range(0x09, 0x0E)]] = False
#: Maps A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of at most ``limit`` bytes, or of one longer row:
    the first row's number, the bytes and the rows' offsets.  Null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every longest run of bytes that are in ``member``.

    ``member`` may also number kinds of characters (0: none); then a run holds
    one kind.  Runs do not cross rows."""
    kind = member[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(begins)
    ends = np.append(at[1:], len(data))[:len(at)]
    kept = kind[at] != 0
    starts, ends = at[kept], ends[kept]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


class SpanHash:
    """64-bit hashes of spans of a byte array."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self._up) <= len(data):
            size = max(len(data), SLICE_BYTES) + 1
            for name, base in (("_up", _BASE), ("_down", _UNBASE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
