"""Gatekeepers against removing every vertex in turn, and ranks against a direct solution."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from keygraph.plans import dominators, ranking
from keygraph.plans.call_jobs import ENTRY, call_gatekeepers_job, call_rank_job
from keygraph.plans.dominators import gatekeepers
from keygraph.plans.ranking import walk_ranks

CHAIN_WITH_SHORTCUTS = [(i, i + 1) for i in range(20)] + [(3, 9), (12, 17), (9, 5), (18, 2), (4, 4), (0, 1)]


def reached(links, start, without=None):
    receivers = {}
    for s, d in links:
        receivers.setdefault(s, set()).add(d)
    seen, todo = {start}, [start]
    while todo:
        for v in receivers.get(todo.pop(), set()) - seen - {without}:
            seen.add(v)
            todo.append(v)
    return seen


def gates_by_removal(links, start):
    """``{id: (gate, gated)}``: the last gate is the one that all other gates of a vertex gate too."""
    if start not in {v for link in links for v in link}:
        return {}
    everything = reached(links, start)
    gated = {g: everything - reached(links, start, without=g) - {g} for g in everything - {start}} | {start: everything - {start}}
    above = {v: [g for g in everything if v in gated[g]] for v in everything}
    return {v: (max(above[v], key=lambda g: len(above[g]), default=None), len(gated[v])) for v in everything}


def random_links(seed, vertices, links):
    draw = random.Random(seed)
    return [(draw.randrange(vertices), draw.randrange(vertices)) for _ in range(links)]


@pytest.mark.parametrize("links", [CHAIN_WITH_SHORTCUTS, random_links(2, 60, 80), [(1, 0)], [(5, 6)]])
def test_gatekeepers(spark, links):
    got = {r["id"]: (r["gate"], r["gated"]) for r in gatekeepers(spark.createDataFrame(links, "src long, dst long"), 0).collect()}
    assert got == gates_by_removal(links, 0)


def test_gates_of_small_parts_need_no_rounds(spark, monkeypatch):
    """Two parts that share the end 50, an end of one part only, one next to the start, and a vertex that nothing reaches."""
    links = [(0, 1), (1, 2), (2, 3), (3, 2), (3, 50), (0, 10), (10, 11), (11, 12), (12, 50), (12, 51), (11, 51), (0, 52), (12, 52), (99, 2), (11, 0)]
    frame = spark.createDataFrame(links, "src long, dst long")
    gates = lambda **limit: {r["id"]: (r["gate"], r["gated"]) for r in gatekeepers(frame, 0, **limit).collect()}
    assert gates(part_links=1) == gates_by_removal(links, 0)
    monkeypatch.setattr(dominators, "_gates_in_rounds", lambda *_: pytest.fail("rounds over small parts"))
    assert gates() == gates_by_removal(links, 0)


def solved_ranks(links):
    ids = sorted({v for link in links for v in link})
    at = {v: i for i, v in enumerate(ids)}
    walk = np.zeros((len(ids), len(ids)))
    for s, d in set(links):
        walk[at[d], at[s]] = 1
    out = walk.sum(axis=0)
    walk = np.where(out > 0, walk / np.maximum(out, 1), 1 / len(ids))
    ranks = np.linalg.solve(np.eye(len(ids)) - 0.85 * walk, np.full(len(ids), 0.15 / len(ids)))
    return dict(zip(ids, ranks))


@pytest.mark.parametrize("limit", [{}, {"part_links": 10}])
def test_ranks(spark, limit):
    """Several graphs side by side: long cycles, ends without links, a lone self-loop and repeated links."""
    parts = [CHAIN_WITH_SHORTCUTS, random_links(3, 30, 50), [(1, 1)], [(1, 2), (2, 1), (3, 1), (3, 1)]]
    links = [(s + 100 * i, d + 100 * i) for i, part in enumerate(parts) for s, d in part]
    got = {r["id"]: r["rank"] for r in walk_ranks(spark.createDataFrame(links, "src long, dst long"), **limit).collect()}
    assert got == pytest.approx(solved_ranks(links), rel=1e-8)


def test_small_parts_take_no_steps_together(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_walk_together", lambda *_: pytest.fail("steps over all links at once"))
    links = CHAIN_WITH_SHORTCUTS + [(100, 101), (101, 100)]
    got = {r["id"]: r["rank"] for r in walk_ranks(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == pytest.approx(solved_ranks(links), rel=1e-8)


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert gatekeepers(empty, 0).count() == 0 and walk_ranks(empty).count() == 0


def test_call_graph(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    links = [(r["src"], r["dst"]) for r in spark.read.parquet(f"{root}/call_links.parquet").collect()]
    assert {r["id"]: (r["gate"], r["gated"]) for r in call_gatekeepers_job(spark, root).collect()} == gates_by_removal(links, ENTRY)
    assert {r["id"]: r["rank"] for r in call_rank_job(spark, root).collect()} == pytest.approx(solved_ranks(links), rel=1e-8)
