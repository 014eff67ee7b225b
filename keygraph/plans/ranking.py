"""Ranks of vertices, as a random walk along the links visits them.

At every step the walker follows a random link with probability ``damping``; otherwise, and
from a vertex without links, it starts again anywhere. The shares of time it spends at the
vertices solve a system of linear equations. Starting anywhere adds the same to every vertex, so
it is enough to solve ``weight = 1 + damping * (what the senders pass on)`` and to divide
the weights by their sum.

Vertices that no link leads to weigh 1, and those without links of their own pass nothing on. Between
them lie the vertices whose weights depend on each other. They often fall apart into parts that
no link connects, so the steps of the walk run part by part, many parts in one task, and
only parts that are too large for this take their steps together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.operators.graph import degrees
from keygraph.plans.hot_keys import lay_out, shuffle_partitions
from keygraph.plans.parts import PART_LINKS, solve_parts, split_parts
from keygraph.session import cut_lineage

#: Steps of the walk that one job takes.
STEPS_PER_JOB = 8


def walk_ranks(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, part_links: int = PART_LINKS) -> DataFrame:
    """The rank of every endpoint of ``edges(src, dst)``: ``(id, rank)``; ranks sum to 1.

    Repeated edges count once, self-loops are links. Each step shrinks the total error by the
    factor ``damping`` at least, on every graph, so ``tolerance`` alone sets the number of steps.
    Parts of more than ``part_links`` links take their steps together.
    """
    steps = math.ceil(math.log(tolerance) / math.log(damping) / STEPS_PER_JOB) * STEPS_PER_JOB
    links = cut_lineage(edges.select("src", "dst").distinct())
    ends = cut_lineage(degrees(links))
    share = F.try_divide(F.lit(damping), F.col("out_degree")).alias("share")
    senders = ends.select(F.col("id").alias("src"), share, (F.col("in_degree") == 0).alias("first"))
    passing = ends.where("out_degree > 0").select(F.col("id").alias("dst"), F.lit(True).alias("passes"))
    links = cut_lineage(links.join(senders, "src").join(passing, "dst", "left"))
    inner = links.where("passes and not first").select("src", "dst", "share")
    # What arrives from vertices of weight 1 never changes.
    given = cut_lineage(links.where("first").groupBy(F.col("dst").alias("id")).agg((F.sum("share") + 1).alias("base")))
    small, large = split_parts(inner, part_links)
    part_of = small.select(F.explode(F.array("src", "dst")).alias("id"), "part").distinct()
    bases = part_of.join(given, "id").select(F.lit(None).cast("long").alias("src"), F.col("id").alias("dst"), F.col("base").alias("share"), "part")
    settled = solve_parts(small.select("src", "dst", "share", "part").unionByName(bases), _walk(steps), "id long, weight double")
    if not large.isEmpty():
        settled = settled.unionByName(_walk_together(cut_lineage(large.select("src", "dst", "share")), given, steps))
    alone = F.coalesce("weight", "base", F.lit(1.0))
    known = cut_lineage(ends.where("out_degree > 0").select("id").join(settled, "id", "left").join(given, "id", "left").select("id", alone.alias("weight")))
    sent = links.where("passes is null").join(known.withColumnRenamed("id", "src"), "src")
    last = sent.groupBy(F.col("dst").alias("id")).agg((F.sum(F.col("weight") * F.col("share")) + 1).alias("weight"))
    weights = cut_lineage(known.unionByName(last))
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("id", (F.col("weight") / F.lit(total)).alias("rank"))


def _walk(steps: int):
    """``(id, weight)`` after ``steps`` over whole parts; a row without ``src`` gives what its ``dst`` weighs without the other links."""

    def walk(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        linked = rows["src"].is_valid().to_numpy()
        src, dst, share = rows["src"].fill_null(0).to_numpy()[linked], rows["dst"].to_numpy(), rows["share"].to_numpy()
        ids, at = np.unique(np.concatenate([src, dst]), return_inverse=True)
        sender, receiver = at[: len(src)], at[len(src) :]
        base = np.ones(len(ids))
        base[receiver[~linked]] = share[~linked]
        receiver, share, weight = receiver[linked], share[linked], base
        for _ in range(steps):
            weight = base + np.bincount(receiver, weight[sender] * share, len(ids))
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "weight": pa.array(weight, pa.float64())})

    return walk


def _walk_together(links: DataFrame, given: DataFrame, steps: int) -> DataFrame:
    """``(id, weight)`` after ``steps`` over all ``links(src, dst, share)`` at once, a few steps in each job."""
    width = shuffle_partitions(links)
    laid = lay_out(links, "src", "dst", partitions=width)
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct().join(given, "id", "left").select("id", F.coalesce("base", F.lit(1.0)).alias("base"))
    ids = cut_lineage(ids.repartition(width, "id").sortWithinPartitions("id"), keep_layout=True)
    state = ids.withColumnRenamed("base", "weight")
    for _ in range(steps // STEPS_PER_JOB):
        for _ in range(STEPS_PER_JOB):
            sent = laid.join(state.withColumnRenamed("id", "src")).select("dst", (F.col("weight") * F.col("share")).alias("part"))
            arrived = sent.groupBy(F.col("dst").alias("id")).agg(F.sum("part").alias("more"))
            state = ids.join(arrived, "id", "left").select("id", (F.coalesce("more", F.lit(0.0)) + F.col("base")).alias("weight"))
        state = cut_lineage(state, keep_layout=True)
    return state
