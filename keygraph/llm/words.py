"""Words of whole texts as numpy arrays: boundaries and 64-bit hashes, one Arrow batch at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. In UTF-8 these bytes never occur inside another character, so splitting
bytes equals splitting text. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, so memory does not follow the batch size.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents below ``n``."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range ``values[start:end]``; it depends on the values and their order only."""
    up, down = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of some texts: ``data[starts[i]:ends[i]]`` is word ``i``; the words of text
    ``t`` are those from ``splits[t]`` to ``splits[t + 1]``. ``breaks`` tells for each byte value
    whether it separates words; white space does so by default."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray = _IS_SPACE):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        space = breaks[data]
        opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
        opens[1:], closes[:-1] = space[:-1], space[1:]
        filled = offsets[:-1] < offsets[1:]
        opens[offsets[:-1][filled]] = True
        closes[offsets[1:][filled] - 1] = True
        self.starts = np.flatnonzero(opens & ~space)
        self.ends = np.flatnonzero(closes & ~space) + 1
        self.splits = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.splits)

    def hashes(self) -> np.ndarray:
        return range_hashes(_BYTE_CODES[self.data], self.starts, self.ends)


def sliced_texts(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for slices of a string column, in order.

    A slice holds whole texts and at most ``slice_bytes`` bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    n = len(column)
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
