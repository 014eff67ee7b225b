"""Remove passages that repeat anywhere in a corpus, keeping their first occurrence.

A window is ``window`` consecutive words. The first pass counts anchors in count-min
sketches, one per partition, and merges them. A window's anchor is the word run with the
smallest hash inside it, so equal windows have equal anchors, and the count of an anchor is
never below the count of a window that holds it. The second pass groups exactly only the
windows whose anchor is estimated to occur more than once. No repeated window is lost; a
fuller sketch lets more windows through to the exact grouping and changes no result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.llm.sketches import SKETCH_SCHEMA, CellCounts, maybe_repeated, merged_sketch, sketch_bits
from keygraph.llm.words import Words, mix, range_hashes, sliced_texts

#: Words of an anchor.
ANCHOR_WORDS = 8


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


class Windows:
    """The windows of some texts: first word, row and anchor of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        self.words = Words(data, offsets)
        self.hashes = self.words.hashes()
        counts = np.maximum(self.words.counts - size + 1, 0)
        self.rows = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        self.starts = np.repeat(self.words.splits[:-1] - before, counts) + np.arange(int(counts.sum()))
        self.anchors, self.anchor_of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(self.starts):
            length = min(ANCHOR_WORDS, size)
            at = np.arange(len(self.hashes) - length + 1)
            runs = range_hashes(self.hashes, at, at + length)
            place = np.uint64((1 << 24) - 1)
            ranked = (runs & ~place) | (at.astype(np.uint64) & place)
            lowest = _sliding_min(ranked, size - length + 1)[self.starts]
            new = np.ones(len(lowest), bool)
            new[1:] = (lowest[1:] != lowest[:-1]) | (self.rows[1:] != self.rows[:-1])
            self.anchors, self.anchor_of = lowest[new] & ~place, np.cumsum(new) - 1


def _anchor_counts(batches, size: int, bits: int):
    counts = CellCounts(bits)
    for batch in batches:
        for _, _, data, offsets in sliced_texts(batch.column(1)):
            yield from counts.add(Windows(data, offsets, size).anchors)
    yield from counts.rest()


def _candidates(batches, size: int, bits: int, repeated):
    """Windows that may repeat. Of equal windows in one slice only the first goes on to the
    grouping; the others are already known to be repeats, and leave as spans."""
    sketch = repeated.value
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, _, data, offsets in sliced_texts(batch.column(1)):
            windows = Windows(data, offsets, size)
            if not len(windows.anchors):
                continue
            hit = maybe_repeated(windows.anchors, sketch, bits)
            picked = np.flatnonzero(hit[windows.anchor_of])
            if not len(picked):
                continue
            starts, rows = windows.starts[picked], windows.rows[picked]
            one = range_hashes(windows.hashes, starts, starts + size)
            other = range_hashes(mix(windows.hashes), starts, starts + size)
            docs, at = ids[first + rows], starts - windows.words.splits[rows]
            order = np.lexsort((at, docs, other, one))
            same = np.zeros(len(order), bool)
            a, b = order[:-1], order[1:]
            same[1:] = (one[a] == one[b]) & (other[a] == other[b])
            later = np.zeros(len(order), bool)
            later[order] = same
            spans = np.flatnonzero(later)
            opens = np.ones(len(spans), bool)
            opens[1:] = (np.diff(picked[spans]) != 1) | (np.diff(docs[spans]) != 0)
            span_at = np.flatnonzero(opens)
            heads, lone = spans[span_at], ~later
            lengths = np.diff(np.append(span_at, len(spans)))
            keep = np.concatenate([np.flatnonzero(lone), heads])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(one[keep].view(np.int64)), pa.array(other[keep].view(np.int64)), pa.array(docs[keep].astype(np.int64)),
                    pa.array(at[keep].astype(np.int32)), pa.array(np.concatenate([np.zeros(int(lone.sum()), np.int32), lengths.astype(np.int32)])),
                ],
                names=["one", "other", "id", "start", "n"],
            )


def _repeats(batches):
    """From rows sorted by window and place, the spans to remove: all but the first of each window."""
    last = None
    for batch in batches:
        one, other, ids, starts, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
        lone = np.flatnonzero(n == 0)
        same = np.zeros(len(one), bool)
        if len(lone):
            a, b = lone[:-1], lone[1:]
            same[b] = (one[a] == one[b]) & (other[a] == other[b])
            same[lone[0]] = last == (one[lone[0]], other[lone[0]])
            last = (one[lone[-1]], other[lone[-1]])
        out = same | (n > 0)
        yield pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(starts[out]), pa.array(np.maximum(n[out], 1))], names=["id", "start", "n"])


def _remove(batches, size: int):
    for batch in batches:
        spans = batch.column(2)
        for first, end, data, offsets in sliced_texts(batch.column(1)):
            words = Words(data, offsets)
            change = np.zeros(len(words.starts) + 1, np.int64)
            own = spans.slice(first, end - first)
            flat, counts = own.flatten(), np.diff(np.asarray(own.offsets)) if own.null_count == 0 else own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            starts = np.repeat(words.splits[:-1], counts) + flat.field(0).to_numpy(zero_copy_only=False)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + flat.field(1).to_numpy(zero_copy_only=False) + size - 1, -1)
            kept = np.cumsum(change[:-1]) == 0
            text, removed = data.tobytes(), np.concatenate([[0], np.cumsum(~kept)])[words.splits]
            texts = []
            for a, b in zip(words.splits[:-1], words.splits[1:]):
                stay = np.flatnonzero(kept[a:b]) + a
                texts.append(b" ".join([text[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(words.counts.astype(np.int64)), pa.array(np.diff(removed)), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "text"],
            )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed`` and ``text``, the words that stay.

    A word goes if it is covered by a window whose word sequence also starts earlier: in a
    row with a smaller id, or further up in the same text. Windows are judged on the input.
    The words that stay are joined by one space. Null texts count as empty. Rows with a null
    id, and rows that share an id, stay whole, because their places cannot be told apart;
    the windows of rows that share an id still count as earlier occurrences. Ids are whole numbers.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    named = source.where("id is not null")
    bits = sketch_bits(named.agg(F.sum(F.octet_length("text"))).first()[0])
    repeated = merged_sketch(named.mapInArrow(partial(_anchor_counts, size=window, bits=bits), SKETCH_SCHEMA), bits)
    spans = (
        named.mapInArrow(partial(_candidates, size=window, bits=bits, repeated=repeated), "one long, other long, id long, start int, n int")
        .repartition("one", "other").sortWithinPartitions("one", "other", "id", "start")
        .mapInArrow(_repeats, "id long, start int, n int")
        .groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    )
    shared = named.groupBy("id").count().where("count > 1").select("id")
    marked = source.join(spans.join(shared, "id", "left_anti"), "id", "left").select(
        "id", "text", F.coalesce("spans", F.array().cast("array<struct<start: int, n: int>>")).alias("spans")
    )
    return marked.mapInArrow(partial(_remove, size=window), "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
