"""Score documents for quality with random Fourier features over text statistics.

Each text becomes a dozen statistics. Random Fourier features turn them into inputs whose
dot product approximates a Gaussian kernel. Every partition sums its share of the normal
equations, a ridge regression is solved on the totals, and an isotonic curve turns its
output into the share of good documents among the labelled ones with that output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keygraph.llm.words import Words, sliced_texts
from keygraph.session import cut_lineage

FOURIER_FEATURES = 384
KERNEL_WIDTH = 4.0
RIDGE = 1e-4
CALIBRATION_BINS = 1000
#: Partial sums are added up in this many tasks before the driver adds the rest.
SUM_TASKS = 16

#: Kinds of bytes that are counted per text.
_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "shout": b"!?", "bar": b"|",
    "mark": b"#$%&*@^~=+<>{}[]\\_`", "line": b"\n",
}
STATISTICS = ("words", "word_length", *_KINDS, "other_letters", "same_as_before", "distinct")


def _statistics(batches):
    kind_of = np.zeros(256, np.int64)
    for i, chars in enumerate(_KINDS.values(), 1):
        kind_of[list(chars)] = i
    kind_of[128:] = len(_KINDS) + 1
    for batch in batches:
        for first, end, data, offsets in sliced_texts(batch.column(1)):
            words = Words(data, offsets)
            n, rows, hashes = words.counts, end - first, words.hashes()
            text = np.repeat(np.arange(rows), np.diff(offsets))
            kinds = np.bincount(text * (len(_KINDS) + 2) + kind_of[data], minlength=rows * (len(_KINDS) + 2)).reshape(rows, -1)
            row = np.repeat(np.arange(rows), n)
            again = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])], minlength=rows) if len(row) else np.zeros(rows)
            order = np.lexsort((hashes, row))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[1:] != row[:-1])
            per_word = 1 / np.maximum(n, 1)
            letters = np.bincount(row, words.ends - words.starts, minlength=rows)
            columns = [np.log1p(n), np.log1p(letters * per_word), *np.sqrt(kinds[:, 1:].T * per_word), np.sqrt(again * per_word), np.sqrt(np.bincount(row[fresh], minlength=rows) * per_word)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.FixedSizeListArray.from_arrays(pa.array(np.stack(columns, 1).ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))], names=["id", "stats"])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stats)`` for every row; null and empty texts have zeros throughout."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(_statistics, "id long, stats array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def fourier(self, stats: np.ndarray) -> np.ndarray:
        """Cosines of random projections of the standardised statistics, and a constant."""
        random = np.random.default_rng(5)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (len(self.mean), FOURIER_FEATURES))
        phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        waves = np.cos(np.clip((stats - self.mean) / self.scale, -8, 8) @ directions + phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.fourier(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The share of good documents that the calibration curve gives, from 0 to 1."""
        return np.clip(np.interp(self.raw(stats), *self.curve), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _partial_sums(batches, model: QualityModel):
    total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
    for batch in batches:
        inputs = model.fourier(_matrix(batch.column(0)))
        total += inputs.T @ np.column_stack([inputs, batch.column(1).to_numpy(zero_copy_only=False)])
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])


def _add(batches):
    total = None
    for batch in batches:
        for value in batch.column(0):
            part = np.frombuffer(value.as_buffer())
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])


def _bins(batches, model: QualityModel):
    for batch in batches:
        places = np.clip((model.raw(_matrix(batch.column(0))) + 0.5) / 2, 0, 1) * (CALIBRATION_BINS - 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.rint(places).astype(np.int32)), batch.column(1)], names=["bin", "label"])


def isotonic_curve(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours that break the order until the shares ``good / n`` never fall along ``x``."""
    pools: list[list[float]] = []
    for place, g, count in zip(x, good, n):
        pools.append([place * count, g, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    centres, good, n = np.array(pools).T
    return centres / n, good / n


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the rows of ``stats(id, stats)`` that ``labels(id, label)`` marks 0 or 1.

    Null ids and labels are left out, and a row that is labelled repeatedly takes part with
    its mean label. Without any labelled row, every document scores 1.
    """
    marks = labels.where("id is not null and label is not null").groupBy("id").agg(F.avg("label").alias("label"))
    rows = cut_lineage(stats.join(marks, "id").select("stats", "label"))
    size = len(STATISTICS)
    summary = rows.agg(F.count("label"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    if not summary[0]:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FOURIER_FEATURES + 1), (np.array([0.0]), np.array([1.0])))
    spread = np.array(summary[1 + size :], float)
    model = QualityModel(np.array(summary[1 : 1 + size], float), np.where(spread > 1e-9, spread, 1.0), np.zeros(FOURIER_FEATURES + 1))
    partial_sums = rows.mapInArrow(partial(_partial_sums, model=model), "sums binary")
    total = sum(np.frombuffer(r["sums"]) for r in partial_sums.repartition(SUM_TASKS).mapInArrow(_add, "sums binary").toLocalIterator())
    total = total.reshape(FOURIER_FEATURES + 1, -1)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * summary[0] * np.eye(len(total)) / FOURIER_FEATURES, total[:, -1])
    bins = rows.mapInArrow(partial(_bins, model=model), "bin int, label double").groupBy("bin").agg(F.sum("label").alias("good"), F.count("label").alias("n"))
    curve = bins.orderBy("bin").toPandas()  # one row per bin at most
    model.curve = isotonic_curve(curve["bin"].to_numpy() / (CALIBRATION_BINS - 1) * 2 - 0.5, curve["good"].to_numpy(), curve["n"].to_numpy())
    return model


def _scores(batches, model: QualityModel):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], names=["id", "score"])


def in_held_out_fold(id_column: Column, folds: int = 5) -> Column:
    """True for the rows that the fit never sees: those whose id, as text, has a checksum divisible by ``folds``."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out`` and ``score``, likelier good the higher.

    The fit sees the labels outside the held-out fold only. Scores come from the text alone;
    null texts are scored as empty ones. Ids are whole numbers.
    """
    stats = cut_lineage(text_statistics(docs, id_col, text_col))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label")).where(~in_held_out_fold(F.col("id")))
    model = fit_quality(stats, known)
    scored = stats.mapInArrow(partial(_scores, model=model), "id long, score double")
    return scored.select(F.col("id").alias(id_col), in_held_out_fold(F.col("id")).alias("held_out"), "score")
