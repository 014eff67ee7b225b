"""Strongly connected components, part by part, and by label refinement where a part is large.

Links that can lie on a cycle are first split into weakly connected parts. Parts of bounded
size are searched by themselves, many in one task. The links of larger parts go through
forward/backward minimum-label refinement:

Vertices start in one class. Each pass works on the edges whose endpoints share a class
and propagates, at the same time, the smallest id that reaches a vertex (``fwd``) and
the smallest id it reaches (``bwd``), both within its class. A vertex with
``fwd == bwd == r`` reaches ``r`` and is reached from it, and ``r`` is the smallest id
of its component, so the component is settled with label ``r``. Every other vertex moves
to class ``(fwd, bwd)``: members of one component share both values, so no component is
ever split, and the smallest vertex of every class settles in every pass. Passes repeat
until every vertex is settled.

Propagation is semi-naive: only vertices whose label dropped send in the next round, so
the work per round follows the changes, not the graph. Edges are laid out twice, by
``src`` for the forward wave and by ``dst`` for the backward one, with hub vertices split
over several parts (:mod:`keygraph.plans.hot_keys`), and both waves travel in the same
round.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.operators.graph import degrees, endpoints
from keygraph.plans.hot_keys import Layout, lay_out
from keygraph.plans.parts import PART_LINKS, by_size, connected_parts, solve_parts, split_parts
from keygraph.session import cut_lineage, next_round


def _propagate(ids: DataFrame, by_src: Layout, by_dst: Layout) -> DataFrame:
    """``(id, fwd, bwd)``: smallest ancestor and descendant over the given edges, self included.

    Labels only ever drop, so the rounds end on every graph.
    """
    start = ids.select("id", F.col("id").alias("fwd"), F.col("id").alias("bwd"), F.lit(True).alias("cf"), F.lit(True).alias("cb"))
    changed = F.col("cf") | F.col("cb")
    state, going = next_round(start.repartition("id").sortWithinPartitions("id"), changed)
    while going:
        f_front = state.where("cf").select(F.col("id").alias("src"), F.col("fwd").alias("m"))
        b_front = state.where("cb").select(F.col("id").alias("dst"), F.col("bwd").alias("m"))
        f_msgs = by_src.join(f_front).select(F.col("dst").alias("id"), F.col("m").alias("mf"), F.lit(None).cast("long").alias("mb"))
        b_msgs = by_dst.join(b_front).select(F.col("src").alias("id"), F.lit(None).cast("long").alias("mf"), F.col("m").alias("mb"))
        msgs = f_msgs.unionByName(b_msgs).groupBy("id").agg(F.min("mf").alias("mf"), F.min("mb").alias("mb"))
        joined = state.join(msgs, "id", "left")
        cf = F.coalesce(F.col("mf") < F.col("fwd"), F.lit(False))
        cb = F.coalesce(F.col("mb") < F.col("bwd"), F.lit(False))
        nxt = joined.select(
            "id",
            F.when(cf, F.col("mf")).otherwise(F.col("fwd")).alias("fwd"),
            F.when(cb, F.col("mb")).otherwise(F.col("bwd")).alias("bwd"),
            cf.alias("cf"), cb.alias("cb"),
        )
        state, going = next_round(nxt, changed)
    return state.select("id", "fwd", "bwd")


def in_order(ahead: dict[int, list[int]], back: dict[int, list[int]]) -> list[list[int]]:
    """The members of every component, each component before those that it links to.

    Two depth-first walks: the first notes the order in which vertices are left, the second goes back along the links.
    """
    left, seen = [], set()
    for start in ahead:
        if start in seen:
            continue
        seen.add(start)
        path = [(start, iter(ahead[start]))]
        while path:
            at, ways = path[-1]
            to = next((v for v in ways if v not in seen), None)
            if to is None:
                left.append(at)
                path.pop()
            else:
                seen.add(to)
                path.append((to, iter(ahead.get(to, ()))))
    found = []
    for start in reversed(left):
        if start not in seen:
            continue
        seen.remove(start)
        members = [start]
        for at in members:
            for v in back.get(at, ()):
                if v in seen:
                    seen.remove(v)
                    members.append(v)
        found.append(members)
    return found


def _both_ways(links: pa.Table) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
    """The receivers of every sender, and the senders of every receiver."""
    ahead, back = defaultdict(list), defaultdict(list)
    for src, dst in zip(links["src"].to_pylist(), links["dst"].to_pylist()):
        ahead[src].append(dst)
        back[dst].append(src)
    return ahead, back


def _labels(links: pa.Table) -> Iterator[pa.RecordBatch]:
    """``(id, component)`` of every vertex on a cycle of whole parts."""
    ids, labels = [], []
    for members in in_order(*_both_ways(links)):
        if len(members) > 1:
            ids += members
            labels += [min(members)] * len(members)
    yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "component": pa.array(labels, pa.int64())})


def strong_components(edges: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """Label every endpoint of ``edges(src, dst)`` with its component's smallest id: ``(id, component)``.

    Repeated edges count once and self-loops join nothing; a vertex on no cycle is its own component.
    """
    found = cyclic_components(edges, part_links)
    return endpoints(edges).join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def cyclic_components(edges: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """The labels of :func:`strong_components` for all vertices that share a component, and perhaps for some that do not.

    Vertices without an incoming or an outgoing link lie on no cycle and leave
    first, hubs among them. What remains often falls apart. No cycle leaves such a part, so each part of
    at most ``part_links`` links is searched by itself, and only larger ones need label rounds.
    """
    live = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    cyclic = cut_lineage(degrees(live).where((F.col("in_degree") > 0) & (F.col("out_degree") > 0)).select("id"))
    live = cut_lineage(
        live.join(cyclic.withColumnRenamed("id", "src"), "src", "left_semi").join(cyclic.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    small, large = split_parts(live, part_links)
    found = solve_parts(small.select("src", "dst", "part"), _labels, "id long, component long")
    if not large.isEmpty():
        found = found.unionByName(_label_rounds(cut_lineage(large.select("src", "dst"))))
    return found


def _label_rounds(live: DataFrame) -> DataFrame:
    """``(id, component)`` for every endpoint of the distinct links ``live``, by label rounds over all of them."""
    pending, settled = cut_lineage(endpoints(live)), []
    while True:
        by_src = lay_out(live, "src", "dst")
        by_dst = lay_out(live, "dst", "src")
        labels = _propagate(pending, by_src, by_dst)
        # labels is already materialised, so both parts are plain filters of it
        done = labels.where(F.col("fwd") == F.col("bwd")).select("id", F.col("fwd").alias("component"))
        settled.append(done)
        rest = labels.where(F.col("fwd") != F.col("bwd"))
        if rest.isEmpty():
            break
        s = rest.select(F.col("id").alias("src"), F.col("fwd").alias("sf"), F.col("bwd").alias("sb"))
        d = rest.select(F.col("id").alias("dst"), F.col("fwd").alias("df"), F.col("bwd").alias("db"))
        live = live.join(s, "src").join(d, "dst").where((F.col("sf") == F.col("df")) & (F.col("sb") == F.col("db"))).select("src", "dst")
        live = cut_lineage(live)
        pending = rest.select("id")
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def component_members(labels: DataFrame, min_size: int = 2) -> DataFrame:
    """Components of at least ``min_size`` vertices: ``(component, members, size)``, members ascending."""
    g = labels.groupBy("component").agg(F.array_sort(F.collect_list("id")).alias("members"))
    g = g.withColumn("size", F.size("members").cast("int"))
    return g.where(F.col("size") >= min_size)


def component_edges(edges: DataFrame, labels: DataFrame, min_size: int = 2, keep_exits: bool = False) -> DataFrame:
    """Distinct edges whose source lies in a component of at least ``min_size`` vertices.

    Without ``keep_exits`` the receiver must lie in the same component (self-loops
    included); with it, edges leaving the component stay, tagged by the source's
    component. Output ``(src, dst, component)``.
    """
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    big = labels.join(sizes.where(F.col("size") >= min_size), "component").select("id", "component")
    e = edges.select("src", "dst").distinct()
    s = big.select(F.col("id").alias("src"), F.col("component"))
    out = e.join(s, "src")
    if not keep_exits:
        d = labels.select(F.col("id").alias("dst"), F.col("component").alias("dst_component"))
        out = out.join(d, "dst").where(F.col("component") == F.col("dst_component")).drop("dst_component")
    return out.select("src", "dst", "component")


def release_order(edges: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """Every vertex with its component and the stage at which it can be released: ``(id, component, stage)``.

    A component that links to no other has stage 0; any other comes one stage after the
    last of those it links to. A vertex without links of its own has stage 0, and one that no link leads to
    holds up no other. Without these the graph often falls apart, and each part of at most ``part_links``
    links is put in order by itself; only larger ones need a round for every stage.
    """
    links = cut_lineage(edges.select("src", "dst").where("src <> dst").distinct())
    ends = cut_lineage(degrees(links))
    inner = ends.where("in_degree > 0 AND out_degree > 0")
    calls = cut_lineage(links.join(inner.select(F.col("id").alias("src")), "src", "left_semi"))
    parts = connected_parts(cut_lineage(calls.join(inner.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst")))
    tagged = calls.join(parts.withColumnRenamed("id", "src"), "src", "left").select("src", "dst", F.coalesce("part", "src").alias("part"))
    small, large = by_size(cut_lineage(tagged), part_links)
    placed = solve_parts(small, _stages, "id long, component long, stage int")
    if not large.isEmpty():
        callers = large.select(F.col("src").alias("id")).distinct()
        placed = placed.unionByName(cut_lineage(_stage_rounds(large.select("src", "dst")).join(callers, "id", "left_semi")))
    below = placed.select(F.col("id").alias("dst"), "stage")
    firsts = links.join(ends.where("in_degree = 0").select(F.col("id").alias("src")), "src", "left_semi").join(below, "dst", "left")
    firsts = firsts.groupBy(F.col("src").alias("id")).agg((F.coalesce(F.max("stage"), F.lit(0)) + 1).alias("stage"))
    known = placed.unionByName(firsts.select("id", F.col("id").alias("component"), "stage"))
    return endpoints(edges).join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.coalesce("stage", F.lit(0)).alias("stage"))


def _stages(links: pa.Table) -> Iterator[pa.RecordBatch]:
    """``(id, component, stage)`` of every sender of whole parts."""
    ahead, back = _both_ways(links)
    lowest, stages = {}, {}
    for members in reversed(in_order(ahead, back)):
        stage = max((stages[v] + 1 for m in members for v in ahead.get(m, ()) if v in stages), default=0)
        lowest |= dict.fromkeys(members, min(members))
        stages |= dict.fromkeys(members, stage)
    columns = {"id": list(ahead), "component": [lowest[v] for v in ahead]}
    yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in columns.items()} | {"stage": pa.array([stages[v] for v in ahead], pa.int32())})


def _stage_rounds(edges: DataFrame) -> DataFrame:
    """``(id, component, stage)`` by rounds over all of ``edges``.

    Components pass their stage on once, when all they link to
    are placed, so every link between components is used once.
    """
    labels = cut_lineage(strong_components(edges))
    callers = labels.select(F.col("id").alias("src"), F.col("component").alias("caller"))
    callees = labels.select(F.col("id").alias("dst"), F.col("component").alias("callee"))
    links = edges.select("src", "dst").distinct().join(callers, "src").join(callees, "dst").where("caller <> callee")
    links = cut_lineage(links.select(F.col("callee").alias("src"), F.col("caller").alias("dst")).distinct())
    laid = lay_out(links, "src", "dst")
    waiting = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("waiting"))
    state = labels.select(F.col("component").alias("id")).distinct().join(waiting, "id", "left").select(
        "id", F.lit(0).alias("stage"), F.coalesce("waiting", F.lit(0)).alias("waiting"), F.col("waiting").isNull().alias("ready")
    )
    state = cut_lineage(state.repartition("id"))
    while not state.where("ready").isEmpty():
        placed = state.where("ready").select(F.col("id").alias("src"), F.col("stage").alias("below"))
        arrived = laid.join(placed).groupBy(F.col("dst").alias("id")).agg((F.max("below") + 1).alias("least"), F.count(F.lit(1)).alias("n"))
        state = cut_lineage(
            state.join(arrived, "id", "left").select(
                "id", F.greatest("stage", "least").alias("stage"), (F.col("waiting") - F.coalesce("n", F.lit(0))).alias("waiting"),
                F.coalesce(F.col("waiting") == F.col("n"), F.lit(False)).alias("ready"),
            )
        )
    return labels.join(state.select(F.col("id").alias("component"), "stage"), "component").select("id", "component", "stage")
