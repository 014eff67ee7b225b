"""The path-set cycle search, with its known blind spots, for comparison.

This is kept for comparison with :func:`keygraph.plans.cycles.simple_cycles`, which is
the one to use. The path-set search runs, per strongly connected component of more than
one vertex, on the edges whose *source* is a member (edges leaving the component stay):

* every vertex holds a set of paths, empty at first;
* round 1 sends ``[src, dst]`` along every edge; later rounds send every path of a
  vertex that received in the round before, along its out-edges;
* an edge stays silent while some path held by its receiver contains its sender twice;
* a receiver replaces its path set by what it received, each path extended by itself
  (a vertex that held no path keeps the received path as it is), duplicates removed;
* after ``num_iter`` rounds, every held path in which the holder occurs at least twice is
  cut from the first occurrence of its last id up to the element before the end,
  rotated to start at its smallest id, and the distinct results are the cycles.

The guard silences a whole edge rather than one path, so some cycles are never found
(both 4-cycles of a two-way ring of four vertices), and the cut looks only at the last
id, so walks that are not simple can be returned (``[1, 1, 2]`` for edges 1->1, 1->2,
2->1). All components are searched together: path rows carry their component, and an
edge is followed only inside the component of its source, which gives the same result
as searching each component on its own.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.functions.paths import closing_loop, format_path, min_position, occurrences, rotate
from keygraph.plans.components import component_edges, cyclic_components
from keygraph.plans.parts import PART_LINKS, PART_STEPS, search_parts
from keygraph.session import cut_lineage


def extend_paths(held: DataFrame | None, received: DataFrame | None, edges: DataFrame) -> DataFrame:
    """One round of the path-set search: the paths each receiver holds next, ``(c, v, path)``.

    ``edges(c, src, dst)`` are the searched edges tagged with their component. In the
    first round (``held`` is None) every edge sends ``[src, dst]``. Later, every vertex in
    ``received(c, v)`` sends each path it holds along its out-edges, except edges whose
    receiver holds a path with the sender twice. A receiver keeps a path as it came when
    it held nothing before, and otherwise appends itself; duplicates count once.
    """
    if held is None:
        msgs = edges.select("c", "dst", F.array("src", "dst").alias("path"))
        had = msgs.select("c", "dst", F.lit(True).alias("had")).where(F.lit(False))
    else:
        repeated = held.select(
            "c", F.col("v").alias("dst"),
            F.explode(F.filter(F.col("path"), lambda x: occurrences(F.col("path"), x) > 1)).alias("src"),
        ).distinct()
        active = edges.join(received.select("c", F.col("v").alias("src")), ["c", "src"], "left_semi")
        open_edges = active.join(repeated, ["c", "dst", "src"], "left_anti")
        msgs = open_edges.join(held.select("c", F.col("v").alias("src"), "path"), ["c", "src"]).select("c", "dst", "path")
        had = held.select("c", F.col("v").alias("dst")).distinct().withColumn("had", F.lit(True))
    got = msgs.distinct().join(had, ["c", "dst"], "left")
    return got.select(
        "c", F.col("dst").alias("v"),
        F.when(F.col("had").isNull(), F.col("path")).otherwise(F.array_append("path", F.col("dst"))).alias("path"),
    ).distinct()


def closed_paths(held: DataFrame) -> DataFrame:
    """Held paths in which their holder ``v`` occurs at least twice: ``(path)``, each once."""
    return held.where(occurrences(F.col("path"), F.col("v")) >= 2).select("path").distinct()


def canonicalize_cycles(paths: DataFrame) -> DataFrame:
    """Cut each closed path to its closing loop and rotate it to start at its smallest id.

    Returns the distinct results as ``(path, cycle, length)``.
    """
    loop = paths.select(closing_loop(F.col("path")).alias("p"))
    cycles = loop.select(rotate(F.col("p"), min_position(F.col("p"))).alias("cycle")).distinct()
    return cycles.select(format_path(F.col("cycle")).alias("path"), "cycle", F.size("cycle").cast("int").alias("length"))


def path_set_cycles(edges: DataFrame, num_iter: int = 10, part_links: int = PART_LINKS) -> DataFrame:
    """Cycles as the path-set search reports them: ``(path, cycle, length)``.

    Components of at most ``part_links`` links that hold few paths are searched by themselves, many in one task.
    """
    e = cut_lineage(component_edges(edges, cyclic_components(edges), keep_exits=True).withColumnRenamed("component", "part"))
    closed, left = search_parts(e, _closed_within(num_iter, PART_STEPS), part_links)
    if not left.isEmpty():
        closed = closed.unionByName(_closed_together(left.withColumnRenamed("part", "c"), num_iter))
    return canonicalize_cycles(closed)


def _closed_within(num_iter: int, most: int):
    """The path-set search within one component, as :func:`extend_paths` does it; it gives up after sending ``most`` paths."""

    def search(links: list[tuple[int, int]]) -> set[tuple[int, ...]] | None:
        held, received, sent = {}, {}, 0
        for turn in range(num_iter):
            silent = {v: {x for p in paths if len(set(p)) < len(p) for x in p if p.count(x) > 1} for v, paths in held.items()}
            got = defaultdict(set)
            for src, dst in links:
                if turn == 0:
                    paths = [(src, dst)]
                elif src in received and src not in silent.get(dst, ()):
                    paths = held[src]
                else:
                    continue
                sent += len(paths)
                if sent > most:
                    return None
                got[dst].update([(*p, dst) for p in paths] if dst in held else paths)
            if not got:
                break
            held, received = held | got, got
        return {p for v, paths in held.items() for p in paths if p.count(v) > 1}

    return search


def _closed_together(e: DataFrame, num_iter: int) -> DataFrame:
    """The closed paths of all components of ``e(c, src, dst)``, by rounds over all of them."""
    held = None
    received = None
    for _ in range(num_iter):
        new_paths = cut_lineage(extend_paths(held, received, e))
        if new_paths.isEmpty():
            break
        receivers = new_paths.select("c", "v").distinct()
        kept = held.join(receivers, ["c", "v"], "left_anti") if held is not None else None
        held = cut_lineage(new_paths if kept is None else kept.unionByName(new_paths))
        received = receivers
    return closed_paths(held)
