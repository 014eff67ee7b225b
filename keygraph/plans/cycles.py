"""Directed paths and cycles: breadth-first reach, simple paths, simple cycles.

Simple cycles are found per strongly connected component, all components at once:
every cycle is grown from its smallest vertex (its root) along edges inside the
component, only through unvisited vertices larger than the root, and is reported when an
edge returns to the root. Each cycle is therefore produced exactly once, already in
canonical form (link direction, smallest id first), with no deduplication pass. Small
components are searched whole, many in one task. In the others, path
rows are one row per partial path, so a large frontier spills instead of living in one
object, and the frontier join is keyed by the path's tip.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.functions.paths import format_path
from keygraph.plans.components import component_edges, cyclic_components
from keygraph.plans.hot_keys import lay_out
from keygraph.plans.parts import PART_LINKS, PART_STEPS, search_parts
from keygraph.session import cut_lineage


class FrontierTooLarge(RuntimeError):
    """Raised instead of truncating when a path frontier exceeds its row limit."""


def reach(edges: DataFrame, start: int) -> DataFrame:
    """Vertices reachable from ``start`` with their fewest-edge distance: ``(id, hops)``.

    Every round but the last finds new vertices, so the rounds end on every graph.
    """
    laid = lay_out(edges.select("src", "dst").distinct(), "src", "dst")
    spark = edges.sparkSession
    frontier = spark.createDataFrame([(int(start),)], "id long")
    seen = cut_lineage(frontier.withColumn("hops", F.lit(0)))
    for hops in count(1):
        step = laid.join(frontier.withColumnRenamed("id", "src")).select(F.col("dst").alias("id")).distinct()
        new = cut_lineage(step.join(seen.hint("merge"), "id", "left_anti"))
        if new.isEmpty():
            return seen
        seen = cut_lineage(seen.unionByName(new.withColumn("hops", F.lit(hops))))
        frontier = new


def simple_paths(edges: DataFrame, links: int) -> DataFrame:
    """Every simple directed path of exactly ``links`` edges: ``(text, path)``.

    Repeated edges count once; vertices on a path are distinct.
    """
    e = edges.select("src", "dst").distinct().where(F.col("src") != F.col("dst"))
    paths = e.select(F.array("src", "dst").alias("path"), F.col("dst").alias("tip"))
    for _ in range(links - 1):
        paths = paths.join(e.withColumnRenamed("src", "tip"), "tip").where(~F.array_contains("path", F.col("dst")))
        paths = paths.select(F.array_append("path", F.col("dst")).alias("path"), F.col("dst").alias("tip"))
    return paths.select(format_path(F.col("path")).alias("text"), "path")


def simple_cycles(
    edges: DataFrame, max_length: int, labels: DataFrame | None = None, max_frontier: int | None = None, part_links: int = PART_LINKS
) -> DataFrame:
    """Every simple directed cycle of 2 to ``max_length`` vertices: ``(path, cycle, length)``.

    ``cycle`` lists the vertices in link direction from the smallest id without repeating
    it; ``path`` joins them with '->'. Self-loops are not cycles. Components of at most ``part_links`` links that
    take few steps are searched by themselves, many in one task, and all others together. With ``max_frontier``,
    raises :class:`FrontierTooLarge` when a round over these holds more partial paths than that.
    """
    if max_length < 2:
        raise ValueError("max_length must be at least 2")
    labels = labels if labels is not None else cyclic_components(edges)
    inside = cut_lineage(component_edges(edges, labels).where(F.col("src") != F.col("dst")).withColumnRenamed("component", "part"))
    steps = PART_STEPS if max_frontier is None else min(PART_STEPS, max_frontier)
    found, left = search_parts(inside, _cycles_within(max_length, steps), part_links)
    cycles = found.withColumnRenamed("path", "cycle")
    if not left.isEmpty():
        cycles = cycles.unionByName(_cycle_rounds(left.select("src", "dst"), max_length, max_frontier))
    return cycles.select(format_path(F.col("cycle")).alias("path"), "cycle", F.size("cycle").cast("int").alias("length"))


def _cycles_within(max_length: int, most: int):
    """A search for the cycles of one component; it gives up after following ``most`` links."""

    def search(links: list[tuple[int, int]]) -> list[list[int]] | None:
        ahead = defaultdict(list)
        for src, dst in links:
            ahead[src].append(dst)
        cycles, steps = [], 0
        for root in ahead:
            paths = [[root]]
            while paths:
                path = paths.pop()
                ways = ahead[path[-1]]
                steps += len(ways)
                if steps > most:
                    return None
                for to in ways:
                    if to == root:
                        cycles.append(path)
                    elif to > root and len(path) < max_length and to not in path:
                        paths.append([*path, to])
        return cycles

    return search


def _cycle_rounds(inside: DataFrame, max_length: int, max_frontier: int | None) -> DataFrame:
    """``(cycle)`` for the distinct links ``inside`` components: all paths grow by one link a round."""
    laid = lay_out(inside, "src", "dst")
    paths = cut_lineage(
        inside.where(F.col("dst") > F.col("src")).select(F.col("src").alias("root"), F.col("dst").alias("tip"), F.array("src", "dst").alias("path"))
    )
    found = []
    for length in range(2, max_length + 1):
        ext = laid.join(paths.withColumnRenamed("tip", "src")).withColumnRenamed("src", "tip")
        closes = F.col("dst") == F.col("root")
        if length == max_length:
            found.append(cut_lineage(ext.where(closes).select(F.col("path").alias("cycle"))))
            break
        # One materialised step holds both the cycles closed in this round and the paths
        # that grow on; a grown path only visits ids above its root that it has not seen.
        grows = (F.col("dst") > F.col("root")) & ~F.array_contains("path", F.col("dst"))
        step = cut_lineage(
            ext.where(closes | grows).select(
                "root", F.col("dst").alias("tip"), closes.alias("closed"),
                F.when(closes, F.col("path")).otherwise(F.array_append("path", F.col("dst"))).alias("path"),
            )
        )
        found.append(step.where("closed").select(F.col("path").alias("cycle")))
        paths = step.where(~F.col("closed")).select("root", "tip", "path")
        size = paths.count()
        if size == 0:
            break
        if max_frontier is not None and size > max_frontier:
            raise FrontierTooLarge(f"{size} partial paths of {length + 1} vertices exceed the limit of {max_frontier}")
    cycles = found[0]
    for f in found[1:]:
        cycles = cycles.unionByName(f)
    return cycles


def cycle_members(cycles: DataFrame) -> DataFrame:
    """Per vertex, the number of cycles through it and the shortest of them: ``(id, cycles, shortest)``.

    Vertices on many cycles are the ones whose removal breaks the most of them. The count
    aggregates partially before the shuffle, so a vertex on most cycles costs one row per task.
    """
    on = cycles.select(F.explode("cycle").alias("id"), "length")
    return on.groupBy("id").agg(F.count(F.lit(1)).alias("cycles"), F.min("length").cast("int").alias("shortest"))
