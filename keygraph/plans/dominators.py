"""Vertices that every path from a start must pass, as a tree.

The last such vertex before ``v`` is the parent of ``v`` in the dominator tree. Without the start and
the vertices that link to nothing, a graph often falls apart. A path from the start never
leaves such a part but to end, so each part is searched by itself, many in one task. A vertex
that links to nothing and is reached from several parts has no gate but the start.

If some part is too large for one task, the whole graph is searched in rounds. That search
starts from a tree of shortest paths, in which all gates of a vertex lie above it. As long
as some link reaches a vertex from outside its parent's subtree, the parent is no gate: the vertex moves up to
the lowest common ancestor of its parent and the link's sender. Gates stay above
their vertices throughout, so the tree that no link changes any more is the right one. All vertices
move at once in a round.

Common ancestors are found with jumps: every vertex knows its ancestors at distance 1, 2, 4, and so on, so a
search takes steps in the logarithm of the depth. The start itself is left out of the tree
and stands for "no ancestor", so that the many vertices below it do not meet in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.operators.graph import degrees, endpoints
from keygraph.plans.cycles import reach
from keygraph.plans.dependency_order import in_dependency_order
from keygraph.plans.parts import PART_LINKS, solve_parts, split_parts
from keygraph.session import cut_lineage


def _with_jumps(tree: DataFrame) -> DataFrame:
    """``(id, jumps, depth)`` for ``tree(id, parent)``: ancestors at distance 1, 2, 4, ... below the start."""
    state = tree.select("id", F.col("parent").alias("far"), F.lit(1).alias("depth"), F.expr("filter(array(parent), p -> p is not null)").alias("jumps"))
    state = cut_lineage(state)
    while not state.where("far is not null").isEmpty():
        above = state.select(F.col("id").alias("at"), F.col("far").alias("further"), F.col("depth").alias("rest"))
        # A vertex whose jumps have passed the top looks itself up, as a null key would be a hot one.
        joined = state.join(above, F.coalesce("far", "id") == F.col("at"))
        on = F.col("far").isNotNull()
        further = F.when(on, F.col("further"))
        jumps = F.when(further.isNotNull(), F.concat("jumps", F.array("further"))).otherwise(F.col("jumps"))
        depth = F.col("depth") + F.when(on, F.col("rest")).otherwise(0)
        state = cut_lineage(joined.select("id", further.alias("far"), depth.alias("depth"), jumps.alias("jumps")))
    return state.select("id", "jumps", "depth")


def _common_ancestors(pairs: DataFrame, jumps: DataFrame) -> DataFrame:
    """``(id, parent)``: for each of ``pairs(id, a, b)`` the lowest vertex above or equal to both; null for the start."""
    side = lambda name: jumps.select(F.col("id").alias(name), F.col("jumps").alias(f"{name}_jumps"), F.col("depth").alias(f"{name}_depth"))
    open_pairs, found = cut_lineage(pairs), []
    while not open_pairs.isEmpty():
        both = open_pairs.join(side("a"), "a").join(side("b"), "b")
        gap = F.col("a_depth") - F.col("b_depth")
        # The longest jump that does not pass the other's depth, or, at equal depth, that does not reach a common ancestor.
        lift = F.floor(F.log2(F.abs(gap).cast("double"))).cast("int")
        apart = F.expr("size(filter(arrays_zip(a_jumps, b_jumps), j -> j.a_jumps <> j.b_jumps))")
        a = F.when(gap > 0, F.get("a_jumps", lift)).when((gap == 0) & (apart > 0), F.get("a_jumps", apart - 1)).otherwise(F.col("a"))
        b = F.when(gap < 0, F.get("b_jumps", lift)).when((gap == 0) & (apart > 0), F.get("b_jumps", apart - 1)).otherwise(F.col("b"))
        over = (gap == 0) & (apart == 0)
        answer = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.get("a_jumps", F.lit(0)))
        moved = both.select("id", F.when(over, answer).otherwise(a).alias("a"), b.alias("b"), over.alias("over"))
        moved = cut_lineage(moved)
        found.append(moved.where("over").select("id", F.col("a").alias("parent")))
        open_pairs = moved.where("not over").select("id", "a", "b")
    out = pairs.sparkSession.createDataFrame([], "id long, parent long")
    for part in found:
        out = out.union(part)
    return cut_lineage(out)


def _trees(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """``(id, gate, part)`` of every vertex that is reached in whole parts; a row without ``src`` is a link from the start.

    Vertices are visited in reverse order of leaving them, and gates move up until no link changes any.
    """
    number, names, ahead, back = {}, [None], defaultdict(list), defaultdict(list)
    for part, src, dst in zip(*(rows[c].to_pylist() for c in ("part", "src", "dst"))):
        ends = []
        for v in (src, dst):
            if v is not None and (part, v) not in number:
                number[part, v] = len(names)
                names.append((part, v))
            ends.append(0 if v is None else number[part, v])
        ahead[ends[0]].append(ends[1])
        back[ends[1]].append(ends[0])
    left, seen, path = {}, {0}, [(0, iter(ahead[0]))]
    while path:
        at, ways = path[-1]
        to = next((v for v in ways if v not in seen), None)
        if to is None:
            left[at] = len(left)
            path.pop()
        else:
            seen.add(to)
            path.append((to, iter(ahead.get(to, ()))))
    order, gate, changed = list(left)[-2::-1], {0: 0}, True
    while changed:
        changed = False
        for v in order:
            above = None
            for a in back[v]:
                if a in gate:
                    b = a if above is None else above
                    while a != b:
                        if left[a] < left[b]:
                            a = gate[a]
                        else:
                            b = gate[b]
                    above = a
            if gate.get(v) != above:
                gate[v], changed = above, True
    found = [(names[v][1], names[gate[v]][1] if gate[v] else None, names[v][0]) for v in order]
    yield pa.RecordBatch.from_pydict({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("id", "gate", "part"))})


def _sizes(tree: pa.Table) -> Iterator[pa.RecordBatch]:
    """``(id, gate, gated)``: the number of vertices below each one of whole trees, counted from the leaves up."""
    ids, gates = tree["id"].to_pylist(), tree["gate"].to_pylist()
    gate, below, waiting = dict(zip(ids, gates)), dict.fromkeys(ids, 0), dict.fromkeys(ids, 0)
    for g in gates:
        if g is not None:
            waiting[g] += 1
    for v in [v for v in ids if not waiting[v]]:
        while (g := gate[v]) is not None:
            below[g] += below[v] + 1
            waiting[g] -= 1
            if waiting[g]:
                break
            v = g
    yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "gate": pa.array(gates, pa.int64()), "gated": pa.array([below[v] for v in ids], pa.int64())})


def gatekeepers(edges: DataFrame, start: int, part_links: int = PART_LINKS) -> DataFrame:
    """Every vertex that ``start`` reaches over ``edges(src, dst)``: ``(id, gate, gated)``.

    ``gate`` is the last vertex before ``id`` on all paths from ``start`` to it, null for ``start``.
    ``gated`` counts the vertices that cannot be reached without ``id``. There are no rows if
    ``start`` is no endpoint. Repeated edges and self-loops change nothing. Parts of more than
    ``part_links`` links make the search go in rounds.
    """
    links = cut_lineage(edges.select("src", "dst").distinct().where((F.col("src") != F.col("dst")) & (F.col("dst") != start)))
    ends = cut_lineage(degrees(links))
    # Nothing reaches a vertex without incoming links, except the start.
    senders = ends.where((F.col("in_degree") > 0) | (F.col("id") == start)).select(F.col("id").alias("src"))
    passing = ends.where("out_degree > 0").select(F.col("id").alias("dst"), F.lit(True).alias("passes"))
    links = cut_lineage(links.join(senders, "src").join(passing, "dst", "left"))
    first, later = links.where(F.col("src") == start), links.where(F.col("src") != start)
    small, large = split_parts(later.where("passes").select("src", "dst"), part_links)
    if not large.isEmpty():
        return _gates_in_rounds(edges, start)
    part_of = cut_lineage(small.select(F.explode(F.array("src", "dst")).alias("id"), "part").distinct())
    none = F.lit(None).cast("long")
    of = lambda rows, end: rows.join(part_of.withColumnRenamed("id", end), end, "left").select("src", "dst", F.coalesce("part", end).alias("part"))
    entries = of(first.where("passes").select(none.alias("src"), "dst"), "dst")
    exits = of(later.where("passes is null").select("src", "dst"), "src")
    trees = solve_parts(small.select("src", "dst", "part").unionByName(entries).unionByName(exits), _trees, "id long, gate long, part long")
    ended = first.where("passes is null").select(F.col("dst").alias("id"), none.alias("gate"), F.col("dst").alias("part"))
    merged = trees.unionByName(ended).groupBy("id").agg(F.min("part").alias("part"), F.when(F.count(F.lit(1)) == 1, F.min("gate")).alias("gate"))
    found = solve_parts(merged.select("id", "gate", "part"), _sizes, "id long, gate long, gated long")
    top = edges.where((F.col("src") == start) | (F.col("dst") == start)).limit(1)
    top = top.select(F.lit(start).cast("long").alias("id"), none.alias("gate"), F.lit(found.count()).cast("long").alias("gated"))
    return found.select("id", F.coalesce("gate", F.lit(start).cast("long")).alias("gate"), "gated").unionByName(top)


def _gates_in_rounds(edges: DataFrame, start: int) -> DataFrame:
    """The result of :func:`gatekeepers`, with all vertices moving up at once in each round."""
    hops = cut_lineage(reach(edges, start).join(endpoints(edges), "id", "left_semi"))
    ends = lambda name: hops.select(F.col("id").alias(name), F.col("hops").alias(f"{name}_hops"))
    links = edges.select("src", "dst").distinct().where((F.col("src") != F.col("dst")) & (F.col("dst") != start))
    links = cut_lineage(links.join(ends("src"), "src").join(ends("dst"), "dst"))
    sender = F.when(F.col("src") != start, F.col("src"))
    nearest = links.where("src_hops + 1 = dst_hops").groupBy(F.col("dst").alias("id"))
    tree = cut_lineage(nearest.agg(F.when(F.min("src_hops") > 0, F.min("src")).alias("parent")))
    # A vertex that the start links to has no other gate.
    direct = links.where(sender.isNull()).select(F.col("dst").alias("id")).distinct()
    others = cut_lineage(links.where(sender.isNotNull()).select(F.col("dst").alias("id"), F.col("src").alias("a")).join(direct, "id", "left_anti"))
    changed = True
    while changed:
        jumps = _with_jumps(tree)
        pairs = others.join(tree.where("parent is not null"), "id").where("a <> parent").select("id", "a", F.col("parent").alias("b"))
        common = _common_ancestors(pairs, jumps).join(jumps.select(F.col("id").alias("parent"), "depth"), "parent", "left")
        # All answers for a vertex lie on one path to the start: the highest is common to all.
        highest = common.groupBy("id").agg(F.min_by("parent", F.coalesce("depth", F.lit(0))).alias("new"), F.lit(True).alias("seen"))
        moved = F.col("seen").isNotNull() & ~F.col("new").eqNullSafe(F.col("parent"))
        after = tree.join(highest, "id", "left").select("id", F.when(F.col("seen"), F.col("new")).otherwise(F.col("parent")).alias("parent"), moved.alias("moved"))
        after = cut_lineage(after)
        tree, changed = after.select("id", "parent"), not after.where("moved").isEmpty()
    gates = tree.select("id", F.coalesce("parent", F.lit(start).cast("long")).alias("gate"))
    below = hops.select("id", F.lit(1).cast("long").alias("size"))
    sizes, _ = in_dependency_order(
        below, gates.select(F.col("id").alias("src"), F.col("gate").alias("dst")),
        send={"part": F.col("size")}, merge={"parts": F.sum("part")}, update={"size": F.col("size") + F.col("parts")},
    )
    return sizes.join(gates, "id", "left").select("id", "gate", (F.col("size") - 1).alias("gated"))
