"""Range asymmetric numeral system over a fixed frequency table, with interleaved lanes.

A block holds token ids dealt out over ``LANES`` lanes, which numpy codes side by side. The
payload is a little-endian array of 32-bit words. Checkpoints keep the lane states every
``CHECKPOINT_STEPS`` steps, so one block can be decoded from several places at once.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Frequencies of a table add up to ``2 ** PRECISION``.
PRECISION = 20
LANES = 1024
CHECKPOINT_STEPS = 256

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Shared by all blocks of a table; every symbol of the vocabulary can be coded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequencies) - self.frequencies
        self._symbols: np.ndarray | None = None

    @property
    def symbols(self) -> np.ndarray:
        """The symbol of every slot."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))
        return self._symbols

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Scale counts to the table's total; symbols that never occur keep a frequency of one."""
        total, size = 1 << PRECISION, len(counts)
        if size > total // 2:
            raise ValueError(f"a vocabulary of {size} symbols needs a larger precision than {PRECISION} bits")
        share = counts.astype(np.float64) * ((total - size) / max(1, counts.sum()))
        frequencies = 1 + np.floor(share).astype(np.int64)
        frequencies[np.argmax(frequencies)] += total - frequencies.sum()
        return cls(frequencies)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Payload, checkpoints and checksum of one block of token ids."""
    steps = -(-len(ids) // LANES)
    dealt = np.zeros(steps * LANES, np.uint32)
    dealt[: len(ids)] = ids
    dealt = dealt.reshape(steps, LANES)
    state = np.full(LANES, _LOW, np.uint64)
    words, marks, written = [], [], 0
    shift = np.uint64(63 - PRECISION)
    for step in range(steps - 1, -1, -1):
        frequency, below = table.frequencies[dealt[step]], table.below[dealt[step]]
        full = state >= frequency << shift
        out = state[full]
        words.append(out.astype(np.uint32))
        written += len(out)
        state[full] = out >> _WORD
        whole = state // frequency
        state = (whole << np.uint64(PRECISION)) + state - whole * frequency + below
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    payload = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return {
        "n_tokens": len(ids),
        "payload": payload.astype("<u4").tobytes(),
        "checkpoints": [{"word": written - at, "states": s.astype("<u8").tobytes()} for at, s in marks[::-1]],
        "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
    }


def decode_part(block: dict, table: FrequencyTable, part: int) -> np.ndarray:
    """The ids from checkpoint ``part`` up to the next one."""
    mark = block["checkpoints"][part]
    state = np.frombuffer(mark["states"], "<u8").copy()
    payload, at = np.frombuffer(block["payload"], "<u4"), mark["word"]
    first = part * CHECKPOINT_STEPS
    steps = min(CHECKPOINT_STEPS, -(-block["n_tokens"] // LANES) - first)
    ids = np.empty((steps, LANES), np.uint32)
    for step in range(steps):
        slot = state & np.uint64((1 << PRECISION) - 1)
        ids[step] = table.symbols[slot]
        state = table.frequencies[ids[step]] * (state >> np.uint64(PRECISION)) + slot - table.below[ids[step]]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | payload[at : at + len(low)]
        at += len(low)
    return ids.ravel()[: block["n_tokens"] - first * LANES]


def decode_block(block: dict, table: FrequencyTable) -> np.ndarray:
    """All ids of a block; fails if they do not match its checksum."""
    parts = [decode_part(block, table, i) for i in range(len(block["checkpoints"]))]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
