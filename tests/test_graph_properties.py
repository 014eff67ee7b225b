"""Graph algorithms on random small graphs against plain Python searches."""

from __future__ import annotations

import random

import pytest

from keygraph.plans.components import strong_components
from keygraph.plans.cycles import simple_cycles


def random_graph(seed: int, n: int = 9, m: int = 22):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]


def reachable(edges):
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    nodes = {v for e in edges for v in e}
    reach = {}
    for v in nodes:
        seen, todo = {v}, [v]
        while todo:
            for w in out.get(todo.pop(), ()):
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        reach[v] = seen
    return reach


def brute_cycles(edges, max_length):
    """Every simple cycle by depth-first search from each vertex as its smallest member."""
    out = {}
    for s, d in set(edges):
        if s != d:
            out.setdefault(s, set()).add(d)
    found = set()

    def walk(root, path):
        for w in out.get(path[-1], ()):
            if w == root and len(path) >= 2:
                found.add(tuple(path))
            elif w > root and w not in path and len(path) < max_length:
                walk(root, path + [w])

    for v in sorted(out):
        walk(v, [v])
    return found


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_components_are_mutual_reachability(spark, seed):
    edges = random_graph(seed)
    reach = reachable(edges)
    want = {v: min(w for w in reach[v] if v in reach[w]) for v in reach}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in strong_components(df).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [21, 22])
def test_cycles_match_depth_first_search(spark, seed):
    edges = random_graph(seed, n=8, m=20)
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {tuple(r["cycle"]) for r in simple_cycles(df, 6).collect()}
    assert got == brute_cycles(edges, 6)


def test_components_ignore_partition_count(spark):
    edges = random_graph(31, n=12, m=30)
    df = spark.createDataFrame(edges, "src long, dst long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((r["id"], r["component"]) for r in strong_components(df.repartition(int(n))).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
