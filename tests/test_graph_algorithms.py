"""Golden cases for cost roll-up, components and cycles on small hand-traced graphs."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keygraph.plans.components import strong_components
from keygraph.plans.costs import rollup_conserving, rollup_cumulative
from keygraph.plans.cycles import simple_cycles, simple_paths

SAMPLE_EDGES = [(1, 3), (2, 3), (3, 4), (3, 5), (3, 10), (5, 6), (6, 8), (8, 7), (8, 9)]
SAMPLE_COSTS = [100, 100, 60, 20, 40, 25, 20, 60, 30, 10]
SAMPLE_FINAL = {1: 100, 2: 100, 3: 260, 4: Fraction(320, 3), 5: Fraction(380, 3), 6: Fraction(455, 3),
                7: Fraction(755, 6), 8: Fraction(635, 3), 9: Fraction(815, 6), 10: Fraction(290, 3)}


def frames(spark, costs, edges):
    v = spark.createDataFrame([(i + 1, str(c)) for i, c in enumerate(costs)], "id long, cost string").withColumn("cost", F.col("cost").cast("decimal(30,12)"))
    e = spark.createDataFrame(edges, "src long, dst long") if edges else spark.createDataFrame([], "src long, dst long")
    return v, e


def as_map(df, col):
    return {r["id"]: float(r[col]) for r in df.collect()}


@pytest.mark.parametrize("mode", ["cumulative", "conserving"])
def test_sample_both_modes_agree(spark, mode):
    v, e = frames(spark, SAMPLE_COSTS, SAMPLE_EDGES)
    if mode == "cumulative":
        out, rounds = rollup_cumulative(v, e)
        got = as_map(out, "cost")
        assert rounds == 5
    else:
        out, _ = rollup_conserving(v, e)
        got = as_map(out, "total")
    for k, want in SAMPLE_FINAL.items():
        assert got[k] == pytest.approx(float(want), abs=1e-9)


@pytest.mark.parametrize(
    "edges,costs,cumulative,conserving",
    [
        ([(1, 2), (1, 3), (2, 3), (3, 4)], [100, 10, 1, 0], [100, 60, 111, 162], [100, 60, 111, 111]),
        ([(1, 2), (2, 3)], [0, 5, 7], [0, 5, 7], [0, 5, 12]),
        ([(1, 2), (2, 3)], [-4, 5, 7], [-4, 1, 7], [-4, 1, 8]),
        ([(1, 2), (1, 2), (1, 3)], [90, 0, 0], [90, 60, 30], [90, 60, 30]),
        ([], [5], [5], [5]),
    ],
)
def test_cost_edge_cases(spark, edges, costs, cumulative, conserving):
    v, e = frames(spark, costs, edges)
    cum = as_map(rollup_cumulative(v, e)[0], "cost")
    con = as_map(rollup_conserving(v, e)[0], "total")
    assert [cum[i + 1] for i in range(len(costs))] == pytest.approx(cumulative)
    assert [con[i + 1] for i in range(len(costs))] == pytest.approx(conserving)


def edge_frame(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def cycles_of(spark, edges, max_length=10):
    return sorted(tuple(r["cycle"]) for r in simple_cycles(edge_frame(spark, edges), max_length).collect())


def test_cycle_cases(spark):
    assert cycles_of(spark, SAMPLE_EDGES) == []
    assert cycles_of(spark, [(1, 2), (2, 3), (3, 4), (4, 5), (5, 1)]) == [(1, 2, 3, 4, 5)]
    bridged = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6)]
    assert cycles_of(spark, bridged) == [(1, 2, 3), (4, 5)]
    assert cycles_of(spark, [(1, 2), (2, 1), (2, 3), (3, 2)]) == [(1, 2), (2, 3)]
    ring = [(1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (4, 3), (4, 1), (1, 4)]
    assert cycles_of(spark, ring) == [(1, 2), (1, 2, 3, 4), (1, 4), (1, 4, 3, 2), (2, 3), (3, 4)]
    assert cycles_of(spark, [(1, 1), (1, 2), (2, 1)]) == [(1, 2)]
    assert cycles_of(spark, ring, max_length=3) == [(1, 2), (1, 4), (2, 3), (3, 4)]


def test_components_bridged(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6), (7, 7)]
    labels = {r["id"]: r["component"] for r in strong_components(edge_frame(spark, edges)).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}


def test_simple_paths_three_links(spark):
    e = edge_frame(spark, [(1, 2), (2, 3), (3, 4), (3, 1), (2, 2), (1, 2)])
    got = sorted(r["text"] for r in simple_paths(e, 3).collect())
    assert got == ["1->2->3->4"]


PATH_SET_CASES = [
    ([(1, 2), (2, 3), (3, 4), (4, 5), (5, 1)], [[1, 2, 3, 4, 5]]),
    ([(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6)], [[1, 2, 3], [4, 5]]),
    ([(1, 2), (2, 1), (2, 3), (3, 2)], [[1, 2], [2, 3]]),
    # the guard silences whole edges, so neither 4-cycle of a two-way ring is found
    ([(1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (4, 3), (4, 1), (1, 4)], [[1, 2], [2, 3], [3, 4], [1, 4]]),
    # the cut looks only at the last id, so a walk through a self-loop comes back too
    ([(1, 1), (1, 2), (2, 1)], [[1, 2], [1, 1, 2]]),
]


@pytest.mark.parametrize("edges,expected", PATH_SET_CASES)
def test_path_set_search_as_traced(spark, edges, expected):
    from keygraph.plans.path_set_cycles import path_set_cycles

    got = sorted(tuple(r["cycle"]) for r in path_set_cycles(edge_frame(spark, edges), num_iter=10).collect())
    assert got == sorted(tuple(c) for c in expected)


def test_canonical_cut_and_rotation(spark):
    from keygraph.plans.path_set_cycles import canonicalize_cycles

    paths = spark.createDataFrame([([2, 3, 4, 5, 1, 2, 3],)], "path array<bigint>")
    rows = canonicalize_cycles(paths).collect()
    assert [(r["path"], list(r["cycle"]), r["length"]) for r in rows] == [("1->2->3->4->5", [1, 2, 3, 4, 5], 5)]


@pytest.mark.parametrize("mode", ["cumulative", "conserving"])
def test_allocate_costs_dispatch(spark, mode):
    from keygraph.plans.costs import allocate_costs

    v, e = frames(spark, SAMPLE_COSTS, SAMPLE_EDGES)
    got = as_map(allocate_costs(v, e, mode=mode), "cost")
    if mode == "cumulative":
        assert got == pytest.approx({k: float(x) for k, x in SAMPLE_FINAL.items()})
    else:
        assert sum(got[k] for k in (4, 7, 9, 10)) == pytest.approx(sum(SAMPLE_COSTS))
    with pytest.raises(ValueError):
        allocate_costs(v, e, mode="other")
