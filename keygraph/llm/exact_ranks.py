"""Exact ranks over a whole table by parallel sorting with regular sampling.

Every partition sorts its own rows into a run. Rows at regular distances in the runs give the
splitters, so no range holds more than about twice its share, however values are spread. The
runs are cut at the splitters, each range gets its segments and merges them, and the counts
of the ranges before it turn places within a range into ranks.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keygraph.session import cut_lineage


def _keys(batch: pa.RecordBatch, last_id) -> tuple[np.ndarray, np.ndarray]:
    """Scores turned round, so that they ascend, and ids, with nulls as the last ones."""
    ids = batch.column(batch.schema.get_field_index("id")).fill_null(last_id)
    return -batch.column(batch.schema.get_field_index("score")).to_numpy(zero_copy_only=False), ids.to_numpy(zero_copy_only=False)


def _regular_samples(batches, stride: int):
    """Every ``stride``-th row of a sorted run."""
    seen = 0
    for batch in batches:
        picked = np.arange((stride - 1 - seen) % stride, len(batch), stride)
        seen += len(batch)
        yield batch.take(pa.array(picked))


def _segments(batches, splitters: list[tuple], last_id):
    """Add to the rows of a sorted run the number of splitters that are not above them."""
    for batch in batches:
        scores, ids = _keys(batch, last_id)
        cuts = []
        for score, row_id in splitters:
            low, high = np.searchsorted(scores, -score, "left"), np.searchsorted(scores, -score, "right")
            cuts.append(low + np.searchsorted(ids[low:high], row_id, "left"))
        part = np.searchsorted(np.array(cuts, np.int64), np.arange(len(batch)), "right").astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=[*batch.schema.names, "part"])


def _numbered(batches, before: dict[int, int]):
    """Ranks of rows that come range by range, each in order."""
    now, place = None, 0
    for batch in batches:
        parts = batch.column(batch.schema.get_field_index("part")).to_numpy(zero_copy_only=False)
        ranks = np.empty(len(parts), np.int64)
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1)) if len(parts) else []
        for a, b in zip(edges[:-1], edges[1:]):
            if parts[a] != now:
                now, place = int(parts[a]), before[int(parts[a])]
            ranks[a:b] = np.arange(place + 1, place + 1 + b - a)
            place += b - a
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ranks)], names=[*batch.schema.names[:-1], "rank"])


def exact_ranks(rows: DataFrame, total: int, ranges: int | None = None) -> DataFrame:
    """``rows`` with a column ``rank``: 1, 2, 3... by ``score`` descending, then ``id`` ascending.

    ``rows`` has a column ``id``, a whole number or text, and a column ``score`` of numbers
    without nulls; ``total`` is its number of rows. Null ids come last among equal scores. Rows that
    agree in both get neighbouring ranks in either order. ``ranges`` is the session's shuffle
    width by default.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc_nulls_last("id")]
    last_id = "\U0010ffff" if isinstance(rows.schema["id"].dataType, StringType) else np.iinfo(np.int64).max
    runs = rows.coalesce(ranges).sortWithinPartitions(*order)
    stride = max(1, math.ceil(total / ranges**2))
    samples = runs.select("score", "id").mapInArrow(partial(_regular_samples, stride=stride), runs.select("score", "id").schema)
    # At most ranges ** 2 samples and one more for each run, so a single task can sort them.
    placed = samples.withColumn("at", F.row_number().over(Window.orderBy(*order)))
    splitters = [(r["score"], last_id if r["id"] is None else r["id"]) for r in placed.where(F.col("at") % ranges == 0).orderBy("at").collect()][: ranges - 1]
    cut = runs.mapInArrow(partial(_segments, splitters=splitters, last_id=last_id), runs.withColumn("part", F.lit(0)).schema)
    held = cut_lineage(cut.repartitionById(ranges, F.col("part")))
    counts = dict(held.groupBy("part").count().collect())
    before, sofar = {}, 0
    for part in sorted(counts):
        before[part], sofar = sofar, sofar + counts[part]
    merged = held.sortWithinPartitions("part", *order)
    return merged.mapInArrow(partial(_numbered, before=before), rows.withColumn("rank", F.lit(0).cast("long")).schema)
