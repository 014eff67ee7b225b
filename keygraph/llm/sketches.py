"""Count-min sketches that tell which hashes occur more than once in a table.

Partitions count on their own and hand on the cells they met; merging makes one bitmap of
the cells that were met more than once. Counts are never too low, so a hash that occurs
twice is always reported. A fuller sketch also reports more hashes that occur once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from keygraph.llm.words import mix

#: Largest sketch that is sent to every worker, as a power of two of one-bit cells (64 MB).
MAX_SKETCH_BITS = 29
#: A sketch is merged in slices of this many cells, as a power of two.
SLICE_BITS = 22
#: Hashes that a partition holds before it hands on what it has counted.
HELD_HASHES = 1 << 21
SKETCH_SCHEMA = "slice int, cells binary"


def sketch_bits(cells: int | None) -> int:
    """The power of two that gives at least ``cells`` cells, within the bounds."""
    return min(MAX_SKETCH_BITS, max(SLICE_BITS, int(cells or 0).bit_length()))


def _cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of every hash in each of the sketch's two rows, which share one range of cells."""
    half = np.uint64(1 << (bits - 1))
    return [mix(hashes) >> np.uint64(65 - bits), (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(65 - bits)) + half]


class CellCounts:
    """The cells that one partition has met, as rows of ``SKETCH_SCHEMA``.

    A cell is listed once, or twice if the partition met it more than once.
    """

    def __init__(self, bits: int):
        self.bits, self.held, self.count = bits, [], 0

    def add(self, hashes: np.ndarray):
        if len(hashes):
            self.held += _cells(hashes, self.bits)
            self.count += len(hashes)
        if self.count > HELD_HASHES:
            yield from self.rest()

    def rest(self):
        if not self.held:
            return
        cells, n = np.unique(np.concatenate(self.held), return_counts=True)
        self.held, self.count = [], 0
        cells = np.repeat(cells, np.minimum(n, 2))
        slices = (cells >> np.uint64(SLICE_BITS)).astype(np.int64)
        edges = np.flatnonzero(np.diff(slices, prepend=-1, append=-1))
        low = (cells & np.uint64((1 << SLICE_BITS) - 1)).astype("<u4")
        parts = [low[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(slices[edges[:-1]].astype(np.int32)), pa.array(parts, pa.binary())], names=["slice", "cells"])


def _merge_sketches(batches):
    """Rows sorted by slice become one bitmap per slice: the cells counted more than once."""
    now, seen, again = None, None, None
    for batch in batches:
        for number, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number != now:
                if now is not None:
                    yield _bitmap(now, again)
                now, seen, again = number, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
            cells = np.frombuffer(cells.as_buffer(), "<u4")
            again[cells[1:][cells[1:] == cells[:-1]]] = True
            again[cells[seen[cells]]] = True
            seen[cells] = True
    if now is not None:
        yield _bitmap(now, again)


def _bitmap(number: int, again: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())], names=["slice", "bits"])


def merged_sketch(partial_counts: DataFrame, bits: int) -> Broadcast:
    """Merge the rows of all partitions, slice by slice, and send the bitmap to the workers."""
    merged = partial_counts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge_sketches, "slice int, bits binary")
    repeated = np.zeros(1 << (bits - 3), np.uint8)
    for row in merged.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        repeated[row["slice"] * len(part) : (row["slice"] + 1) * len(part)] = part
    return partial_counts.sparkSession.sparkContext.broadcast(repeated)


def maybe_repeated(hashes: np.ndarray, repeated: np.ndarray, bits: int) -> np.ndarray:
    """False for hashes that surely occur once at most."""
    hit = np.ones(len(hashes), bool)
    for cells in _cells(hashes, bits):
        hit &= (repeated[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return hit
