"""Remove lines that many documents share, keeping them in the last document only.

Lines are known by 128-bit hashes, which lie in sorted runs. Documents come in batches. The
lines of a batch are sorted the same way and merged with the runs: those that no run holds
become a new run, the others are noted as repeats. When a level has ``fan_in`` runs, they are
merged into one run of the next level, so a batch never meets more than a few runs and a line is
rewritten once a level. All runs are partitioned alike, so only the new batch is shuffled.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.llm.heavy_keys import join_counted
from keygraph.llm.words import sliced_texts
from keygraph.session import cut_lineage

LINE = ["one", "other"]
_SPACES = b" \t\n\x0b\x0c\r"


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line without outer white space and with a-z for A-Z; None if that is too short."""
    key = line.strip(_SPACES).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _texts(column):
    """The texts of a column as bytes, one at a time."""
    for _, _, data, offsets in sliced_texts(column):
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield data[a:b].tobytes()


def _hash_lines(batches, min_chars: int):
    """One row for each different line of a document."""
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(_texts(batch.column(1))):
            own = {_line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
            rows += [row] * len(own)
            found += own
        halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], names=["id", *LINE]
        )


class LineRuns:
    """The lines of all batches so far, each in one sorted run: ``(one, other, last, n)``.

    ``last`` is the largest id of the documents that hold the line in one batch and ``n`` their number.
    """

    def __init__(self, fan_in: int = 3):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of ``(id, one, other)`` rows and return its lines that were new."""
        own = lines.groupBy(*LINE).agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
        known = F.lit(False)
        for i, run in enumerate(run for level in self.levels for run in level):
            own = own.join(run.select(*LINE, F.lit(True).alias(f"in_{i}")).hint("merge"), LINE, "left")
            known |= F.col(f"in_{i}").isNotNull()
        merged = cut_lineage(own.select(*LINE, "last", "n", known.alias("known")).sortWithinPartitions(*LINE), keep_layout=True)
        self.repeats.append(merged.where("known").drop("known"))
        new = merged.where("not known").drop("known")
        self._store(new, 0)
        return new

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            runs = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._store(cut_lineage(runs.sortWithinPartitions(*LINE), keep_layout=True), level + 1)

    def totals(self) -> DataFrame:
        """Every line once, with the largest id and the number of documents over all batches."""
        entries = reduce(DataFrame.unionByName, [run for level in self.levels for run in level] + self.repeats)
        return entries.groupBy(*LINE).agg(F.max("last").alias("last"), F.sum("n").alias("n"))


def _remove(batches, min_chars: int):
    for batch in batches:
        gone = batch.column(2)
        sizes = gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = gone.flatten()
        pairs = np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in range(2)], axis=1)
        ends = np.cumsum(sizes)
        texts, n_lines, n_dropped = [], [], []
        for text, size, end in zip(_texts(batch.column(1)), sizes.tolist(), ends.tolist()):
            lines = text.count(b"\n") + 1
            if size:
                dropped = {pair.tobytes() for pair in pairs[end - size : end]}
                left = [line for line in text.split(b"\n") if _line_hash(line, min_chars) not in dropped]
                text = b"\n".join(left)
                n_dropped.append(lines - len(left))
            else:
                n_dropped.append(0)
            texts.append(text)
            n_lines.append(lines)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.large_binary()).cast(pa.large_string())],
            names=["id", "n_lines", "n_dropped", "text"],
        )


def remove_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3, batches: int = 8
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_lines``, ``n_dropped`` and ``text``, the lines that stay.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z. Those of at least ``min_chars`` characters that at least ``min_docs`` documents hold
    are dropped from all of them but the one with the largest id, where every repeat of the
    line stays too. Null and empty texts are one empty line. Rows that share an id count as
    several documents, and all of them keep the line if their id is the largest. Rows with a
    null id stay whole and their lines don't count. A task holds one text at a time.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    named = rows.where("id is not null")
    held = cut_lineage(named.mapInArrow(partial(_hash_lines, min_chars=min_chars), f"id {id_type}, one long, other long"))
    runs = LineRuns()
    for number in range(batches):
        runs.add(held.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number))
    shared = cut_lineage(runs.totals().where(F.col("n") >= min_docs))
    gone = join_counted(held, shared, LINE, "n", held.count()).where("id <> last")
    marked = rows.join(gone.groupBy("id").agg(F.collect_set(F.struct(*LINE)).alias("gone")), "id", "left")
    whole = F.array().cast("array<struct<one: bigint, other: bigint>>")
    kept = marked.select("id", "text", F.coalesce("gone", whole).alias("gone")).mapInArrow(
        partial(_remove, min_chars=min_chars), f"id {id_type}, n_lines long, n_dropped long, text string"
    )
    return kept.withColumnRenamed("id", id_col)
