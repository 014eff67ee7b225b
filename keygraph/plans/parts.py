"""Weakly connected parts of a graph, and work on many whole parts in one task.

Links of neighbouring ids often belong together. So each batch of links first finds the groups
that it connects by itself. Only vertices that several batches meet connect these groups
further, and only the groups go through the rounds of :func:`keygraph.llm.linked.components`,
not the vertices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.llm.linked import components
from keygraph.session import cut_lineage

#: Links of a weakly connected part that one task searches at once.
PART_LINKS = 1 << 16
#: Steps of a path search that one part may take within its task.
PART_STEPS = 1 << 18


def _stars(batches):
    """``(a, b)``: every vertex with the smallest one that it is connected to within its batch of links, directions ignored."""
    for batch in batches:
        above: dict[int, int] = {}

        def top(v: int) -> int:
            while above.setdefault(v, v) != v:
                above[v] = v = above[above[v]]
            return v

        for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
            a, b = top(src), top(dst)
            above[max(a, b)] = min(a, b)
        ids = list(above)
        yield pa.RecordBatch.from_pydict({"a": pa.array(ids, pa.int64()), "b": pa.array([top(v) for v in ids], pa.int64())})


def connected_parts(links: DataFrame) -> DataFrame:
    """``(id, part)`` for every endpoint of ``links(src, dst)``: vertices connected by links, directions ignored, share a part."""
    stars = cut_lineage(links.repartitionByRange("src").sortWithinPartitions("src").mapInArrow(_stars, "a long, b long"))
    met = cut_lineage(stars.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"), F.max("b").alias("high")))
    several = met.where("low <> high").select(F.col("id").alias("a"), "low")
    merged = components(stars.join(several, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
    return met.join(merged.withColumnRenamed("id", "low"), "low", "left").select("id", F.coalesce("component_id", "low").alias("part"))


def split_parts(links: DataFrame, part_links: int = PART_LINKS) -> tuple[DataFrame, DataFrame]:
    """``links(src, dst, ...)`` with their ``part``: those of parts with at most ``part_links`` links, and those of larger ones."""
    return by_size(cut_lineage(links.join(connected_parts(links).withColumnRenamed("id", "src"), "src")), part_links)


def by_size(tagged: DataFrame, part_links: int = PART_LINKS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``tagged(part, ...)`` whose part has at most ``part_links`` rows, and all others."""
    large = cut_lineage(tagged.groupBy("part").count().where(F.col("count") > part_links).select("part"))
    return tagged.join(large, "part", "left_anti"), tagged.join(large, "part", "left_semi")


def solve_parts(rows: DataFrame, solve: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``solve`` yields for ``rows``; it gets all rows of a ``part`` at once, and many parts together."""

    def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            found = pa.Table.from_batches([batch])
            found = found if rest is None else pa.concat_tables([rest, found])
            parts = found["part"].to_numpy()
            # The next batch may go on with the last part.
            cut = int(parts.searchsorted(parts[-1])) if len(parts) else 0
            rest = found.slice(cut)
            if cut:
                yield from solve(found.slice(0, cut))
        if rest is not None:
            yield from solve(rest)

    return cut_lineage(rows.repartition("part").sortWithinPartitions("part").mapInArrow(whole_parts, schema))


def search_parts(links: DataFrame, search: Callable[[list[tuple[int, int]]], Iterable | None], part_links: int = PART_LINKS) -> tuple[DataFrame, DataFrame]:
    """The paths that ``search`` finds in the links of each part of ``links(src, dst, part)``, as ``(path)``, and the links left over.

    ``search`` returns None for a part that takes too many steps. The links of such parts, and of those with more than
    ``part_links`` links, are left over as a whole.
    """
    small, large = by_size(links, part_links)

    def search_each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        parts, paths = [], []
        for part, ends in groupby(zip(*(rows[c].to_pylist() for c in ("part", "src", "dst"))), itemgetter(0)):
            found = search([(src, dst) for _, src, dst in ends])
            found = [None] if found is None else list(found)
            parts += [part] * len(found)
            paths += found
            if len(paths) > 1 << 14:
                yield _path_rows(parts, paths)
                parts, paths = [], []
        yield _path_rows(parts, paths)

    found = solve_parts(small.select("src", "dst", "part"), search_each, "part long, path array<long>")
    given_up = small.join(found.where("path is null").select("part"), "part", "left_semi")
    return found.where("path is not null").select("path"), cut_lineage(given_up.unionByName(large).select("src", "dst", "part"))


def _path_rows(parts: list, paths: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int64()), "path": pa.array(paths, pa.list_(pa.int64()))})
