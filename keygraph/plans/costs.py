"""Cost roll-up along a directed dependency graph.

Every vertex has an own cost. A sender splits a cost equally over its out-edges
(parallel edges count each time) and receivers add what they get. Two modes:

* **cumulative** -- the resending roll-up, run as message passing. Sources
  (no in-edge) start active. In round 1 every active vertex sends ``cost / out_degree``
  per out-edge. Receivers add the round's summed input to their cost and turn active for
  good when that sum is above zero; in each later round, active vertices that received in
  the round before send their whole new total. It stops when nothing is sent. A vertex
  reached in two different rounds forwards its earlier total twice, so on paths of
  unequal length downstream vertices count it more than once.
* **conserving** -- ``total(v) = cost(v) + sum over in-edges u->v of total(u) / out_degree(u)``.
  Nothing is counted twice, and on an acyclic graph the totals of vertices without
  out-edges sum to all costs. A vertex sends its total once, when all its inputs have
  arrived. In a graph with a cycle some vertices wait for each other, and the roll-up raises.

Costs are ``DECIMAL(38, 12)`` throughout, so sums do not drift; each step is cast back
to that type because Spark widens or narrows decimal scales per operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.operators.graph import degrees
from keygraph.plans.dependency_order import in_dependency_order
from keygraph.plans.pregel import NotSettled, edges_by_src
from keygraph.session import cut_lineage, next_round

MONEY = "decimal(38,12)"


def _share(total, out_degree):
    return (total.cast(MONEY) / out_degree.cast("int")).cast(MONEY)


def rollup_cumulative(vertices: DataFrame, edges: DataFrame, max_iter: int | None = None) -> tuple[DataFrame, int]:
    """Cumulative roll-up of ``vertices(id, cost)`` over ``edges(src, dst)``: ``(id, cost, active)``.

    Returns the frame and the number of rounds. It ends by itself on an acyclic graph. A
    cycle fed with cost never settles: unless that is ruled out, set ``max_iter``, and
    :class:`NotSettled` is raised when messages still flow after that many rounds.
    """
    edges = cut_lineage(edges.select("src", "dst"))
    vertices = cut_lineage(vertices.select("id", "cost"))
    deg = degrees(edges, vertices.select("id"))
    state = vertices.select("id", F.col("cost").cast(MONEY).alias("cost")).join(deg, "id", "right")
    state = state.select(
        "id", F.coalesce(F.col("cost"), F.lit(0).cast(MONEY)).alias("cost"), "out_degree",
        (F.col("in_degree") == 0).alias("active"), F.lit(True).alias("received"),
    )
    state, _ = next_round(state.repartition("id").sortWithinPartitions("id"), F.col("active"))
    laid = edges_by_src(edges)
    rounds = 0
    while True:
        senders = state.where(F.col("received") & F.col("active") & (F.col("out_degree") > 0)).select(
            F.col("id").alias("src"), _share(F.col("cost"), F.col("out_degree")).alias("share")
        )
        inflow = laid.join(senders).groupBy(F.col("dst").alias("id")).agg(F.sum("share").cast(MONEY).alias("inflow"))
        got = F.col("inflow").isNotNull()
        nxt = state.join(inflow, "id", "left").select(
            "id",
            F.when(got, (F.col("cost") + F.col("inflow")).cast(MONEY)).otherwise(F.col("cost")).alias("cost"),
            "out_degree",
            (F.col("active") | F.coalesce(F.col("inflow") > 0, F.lit(False))).alias("active"),
            got.alias("received"),
        )
        nxt, received = next_round(nxt, F.col("received"))
        if not received:
            break
        if max_iter is not None and rounds >= max_iter:
            raise NotSettled(f"cost roll-up still sending after {max_iter} rounds")
        rounds += 1
        state = nxt
    return state.select("id", "cost", "active"), rounds


def rollup_conserving(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Conserving roll-up of ``vertices(id, cost)`` over ``edges(src, dst)``: ``(id, total)``.

    A vertex sends once, when all its inputs have arrived, so every edge carries one share
    and the rounds are as many as the graph has levels. Raises :class:`NotSettled` if
    vertices are left waiting for each other, which is so exactly if there is a cycle.
    """
    e = cut_lineage(edges.select("src", "dst"))
    totals = vertices.select("id", F.col("cost").cast(MONEY).alias("total"))
    start = degrees(e, vertices.select("id")).join(totals, "id", "left").select("id", F.coalesce("total", F.lit(0).cast(MONEY)).alias("total"), "out_degree")
    done, rounds = in_dependency_order(
        start, e,
        send={"share": F.when(F.col("out_degree") > 0, _share(F.col("total"), F.col("out_degree")))},  # sinks send nothing
        merge={"inflow": F.sum("share").cast(MONEY)},
        update={"total": (F.col("total") + F.col("inflow")).cast(MONEY)},
    )
    return done.select("id", "total"), rounds


def one_round_inflow(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """What each vertex receives when every sender splits its own cost over its out-edges.

    ``(id, inflow, senders)`` for vertices with at least one in-edge.
    """
    e = edges.select("src", "dst")
    outdeg = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    shares = vertices.select("id", "cost").join(outdeg, "id").select(
        F.col("id").alias("src"), _share(F.col("cost"), F.col("out_degree")).alias("share")
    )
    return e.join(shares, "src").groupBy(F.col("dst").alias("id")).agg(
        F.sum("share").cast(MONEY).alias("inflow"), F.countDistinct("src").alias("senders")
    )


def allocate_costs(vertices: DataFrame, edges: DataFrame, mode: str = "cumulative", max_iter: int | None = None) -> DataFrame:
    """Roll ``vertices(id, cost)`` up ``edges(src, dst)`` in either mode: ``(id, cost)``.

    ``mode`` is 'cumulative' (resending running totals) or 'conserving' (each cost counted
    once). Raises :class:`NotSettled` when the cumulative roll-up does not settle in
    ``max_iter`` rounds, if given, or when the graph of a conserving one has a cycle.
    """
    if mode == "cumulative":
        out, _ = rollup_cumulative(vertices, edges, max_iter)
        return out.select("id", "cost")
    if mode == "conserving":
        out, _ = rollup_conserving(vertices, edges)
        return out.select("id", F.col("total").alias("cost"))
    raise ValueError(f"unknown mode {mode!r}: use 'cumulative' or 'conserving'")
