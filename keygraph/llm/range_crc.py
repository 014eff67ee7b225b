"""CRC-32 checksums of many byte ranges at once, equal to ``zlib.crc32`` of each range."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np

_ONES = np.uint32(0xFFFFFFFF)
_EIGHT = np.uint32(8)
_LOW = np.uint32(0xFF)
#: Ranges of up to this many bytes are read side by side, one byte of each at a time.
SHORT_BYTES = 32


def _byte_steps() -> np.ndarray:
    """What a byte does to a checksum; 0xEDB88320 is the polynomial of zlib's CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_STEP = _byte_steps()


def range_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The checksum of every range ``data[start:end]``."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, SHORT_BYTES + 1), kind="stable")
    sizes = lengths[order]
    state, at = np.full(len(order), _ONES), starts[order]
    long = int(np.searchsorted(-sizes, -SHORT_BYTES, "left")) if len(order) else 0
    for i in range(int(min(sizes.max(initial=0), SHORT_BYTES))):
        live = int(np.searchsorted(-np.minimum(sizes, SHORT_BYTES + 1), -i, "left"))
        part = state[long:live]
        state[long:live] = _STEP[(part ^ data[at[long:live] + i]) & _LOW] ^ (part >> _EIGHT)
    state ^= _ONES
    for i in range(long):
        state[i] = zlib.crc32(data[at[i] : at[i] + sizes[i]])
    out = np.empty_like(state)
    out[order] = state
    return out


@cache
def _zeros(power: int) -> np.ndarray:
    """Four tables, one for each byte of a checksum: what ``2**power`` zero bytes make of it."""
    if power == 0:
        def step(c):
            return _STEP[c & _LOW] ^ (c >> _EIGHT)
    else:
        half = _zeros(power - 1)

        def step(c):
            return _shift(_shift(c, half), half)
    values = np.arange(256, dtype=np.uint32)
    return np.stack([step(values << np.uint32(8 * i)) for i in range(4)])


def _shift(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0][crcs & _LOW] ^ tables[1][(crcs >> _EIGHT) & _LOW] ^ tables[2][(crcs >> np.uint32(16)) & _LOW] ^ tables[3][crcs >> np.uint32(24)]


def joined_crcs(first: np.ndarray, second: np.ndarray, second_lengths: np.ndarray) -> np.ndarray:
    """The checksum of each first range followed by its second one, from the checksums of both."""
    moved = first.copy()
    for power in range(int(second_lengths.max(initial=0)).bit_length()):
        on = np.flatnonzero((second_lengths >> power) & 1)
        moved[on] = _shift(moved[on], _zeros(power))
    return moved ^ second


def with_byte(crcs: np.ndarray, byte: int) -> np.ndarray:
    """The checksums of the same ranges with one more byte at the end."""
    state = crcs ^ _ONES
    return _STEP[(state ^ np.uint32(byte)) & _LOW] ^ (state >> _EIGHT) ^ _ONES
