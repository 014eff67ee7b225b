"""Connected components of undirected links, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every vertex at the smallest vertex next to it.

    The large star moves the larger neighbours, the small star the vertex itself and its
    smaller ones. Minima are taken before the shuffle, so a hub is no heavy task.
    """
    ways = links.union(links.select("b", "a")) if large else links
    ways = ways.toDF("u", "v") if large else ways.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = ways.join(lowest, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def rough_groups(links: DataFrame) -> DataFrame:
    """``(id, group)`` after a single contraction of ``links(a, b)``.

    Vertices of one group are connected, but a component may still have several groups.
    """
    moved = _star(_star(links.where("a <> b").select("a", "b"), large=True), large=False)
    return cut_lineage(moved.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("group")))


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every vertex of ``links(a, b)`` but the smallest of each component.

    ``component_id`` is the smallest id reachable. Stops when a round changes nothing.
    """
    now = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    mark = None
    while True:
        now = cut_lineage(_star(_star(now, large=True), large=False))
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        mark = tuple(seen)
