"""How many vertices lead to each vertex: counted part by part, or estimated with mergeable sketches.

Without the vertices that no link leads to and those without links of their own, a graph often falls
apart. Within a small part, one bit for each vertex tells who reaches whom, and many parts are counted in one task.

In a large part, an exact answer needs too large a set of ancestors for every vertex. A sketch of 4,096 registers estimates
the size of such a set within a few per cent, takes a few kilobytes however large the set
is, and two sketches merge into that of the union. Members of a cycle all reach each other, so
components send their sketches along the links between them, each one once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.operators.graph import degrees, endpoints
from keygraph.plans.components import in_order, strong_components
from keygraph.plans.dependency_order import in_dependency_order
from keygraph.plans.parts import PART_LINKS, PART_STEPS, by_size, connected_parts, solve_parts
from keygraph.session import cut_lineage

#: Registers of a sketch, as a power of two: a standard error of about 1.6 %.
REGISTER_BITS = 12
#: Vertices whose reach within a part is worked out at once.
BLOCK = 1 << 13


def ancestor_counts(edges: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """About how many other vertices reach each endpoint of ``edges(src, dst)``: ``(id, ancestors)``.

    A vertex never counts for itself. Repeated edges and self-loops change nothing. The numbers are exact unless a
    part has more than ``part_links`` links.
    """
    links = cut_lineage(edges.select("src", "dst").where("src <> dst").distinct())
    ends = cut_lineage(degrees(links))
    inner = ends.where("in_degree > 0 AND out_degree > 0").select("id")
    between = links.join(inner.withColumnRenamed("id", "src"), "src", "left_semi").join(inner.withColumnRenamed("id", "dst"), "dst", "left_semi")
    parts = inner.join(connected_parts(cut_lineage(between.select("src", "dst"))), "id", "left")
    parts = cut_lineage(parts.select("id", F.coalesce("part", "id").alias("part")))
    below = parts.select(F.col("id").alias("dst"), F.col("part").alias("below"))
    # A vertex that no link leads to belongs to the part it links to; if there are several, it is far from each of them.
    firsts = links.join(ends.where("in_degree = 0").select(F.col("id").alias("src")), "src", "left_semi").join(below, "dst", "left")
    firsts = firsts.groupBy("src").agg(F.min("below").alias("low"), F.max("below").alias("high"))
    firsts = firsts.select("src", F.coalesce("low", "src").alias("part"), F.coalesce(F.col("low") < F.col("high"), F.lit(False)).alias("far"))
    above = cut_lineage(firsts.unionByName(parts.select(F.col("id").alias("src"), "part", F.lit(False).alias("far"))))
    tagged = links.join(above, "src").join(below, "dst", "left")
    tagged = cut_lineage(tagged.select("src", "dst", F.when(F.col("far"), F.col("below")).otherwise(F.col("part")).alias("part"), "far"))
    small, large = by_size(tagged.where("part IS NOT NULL"), part_links)
    if not large.isEmpty():
        return _sketched_counts(edges)
    found = solve_parts(small, _counts, "id long, far long, n long")
    if not found.where("id IS NULL").isEmpty():
        return _sketched_counts(edges)
    # Several parts may link to a vertex without links of its own. Only far vertices can reach it through more than one.
    far = found.where("far IS NOT NULL").select("id", "far").unionByName(tagged.where("part IS NULL").select(F.col("dst").alias("id"), F.col("src").alias("far")))
    counts = found.where("far IS NULL").select("id", "n").unionByName(far.distinct().select("id", F.lit(1).cast("long").alias("n")))
    counts = counts.groupBy("id").agg(F.sum("n").cast("double").alias("n"))
    return endpoints(edges).join(counts, "id", "left").select("id", F.coalesce("n", F.lit(0.0)).alias("ancestors"))


def _counts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """``(id, far, n)``: how many vertices of its part reach ``id``.

    For a vertex without links of its own, far ones are not in ``n`` but have a row each. A part with too many of these gives a row of nulls.
    """
    for _, links in groupby(zip(*(rows[c].to_pylist() for c in ("part", "src", "dst", "far"))), itemgetter(0)):
        ahead, back, distant = defaultdict(list), defaultdict(list), set()
        for _, src, dst, far in links:
            ahead[src].append(dst)
            back[dst].append(src)
            if far:
                distant.add(src)
        order = in_order(ahead, back)
        ids = [v for members in order for v in members]
        counts, pairs = dict.fromkeys(back, -1), []
        # One bit for each vertex that may reach others, a block of vertices at a time.
        for start in range(0, len(ids), BLOCK):
            bit = {v: 1 << i for i, v in enumerate(ids[start : start + BLOCK])}
            apart = sum(bit[v] for v in bit.keys() & distant)
            reached = {}
            for members in order:
                mine = 0
                for v in members:
                    mine |= bit.get(v, 0)
                    for u in back.get(v, ()):
                        mine |= reached.get(u, 0)
                for v in members:
                    reached[v] = mine
                    if v in ahead:
                        counts[v] = counts.get(v, -1) + mine.bit_count()
                    else:
                        counts[v] += (mine & ~apart).bit_count()
                        if mine & apart:
                            pairs += [(v, u) for u in bit.keys() & distant if mine & bit[u]]
            if len(pairs) > PART_STEPS:
                counts, pairs = {None: None}, []
                break
        counts = {v: n for v, n in counts.items() if v in back or v is None}
        columns = [*counts, *(v for v, _ in pairs)], [None] * len(counts) + [u for _, u in pairs], [*counts.values()] + [None] * len(pairs)
        yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in zip(("id", "far", "n"), columns)})


def _sketched_counts(edges: DataFrame) -> DataFrame:
    """``(id, ancestors)`` from sketches that components send along all links between them."""
    labels = cut_lineage(strong_components(edges))
    own = labels.groupBy(F.col("component").alias("id")).agg(F.hll_sketch_agg("id", REGISTER_BITS).alias("sketch"))
    senders, receivers = (labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")) for end in ("src", "dst"))
    between = edges.select("src", "dst").join(senders, "src").join(receivers, "dst").where("src_component <> dst_component")
    links = cut_lineage(between.select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")).distinct())
    reached, _ = in_dependency_order(
        own, links, send={"sent": F.col("sketch")}, merge={"merged": F.hll_union_agg("sent")}, update={"sketch": F.hll_union("sketch", "merged")}
    )
    counts = reached.select(F.col("id").alias("component"), (F.hll_sketch_estimate("sketch") - 1).cast("double").alias("ancestors"))
    return labels.join(counts, "component").select("id", "ancestors")
