"""Jobs whose result SQL cannot state simply, against plain Python replays of their rules."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pytest

from keygraph.plans import call_jobs, cost_jobs
from tests.compare import duck

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root


def test_reach_from_entry_is_breadth_first(spark, folder):
    links = duck(folder).sql("SELECT DISTINCT src, dst FROM call_links").fetchall()
    out = defaultdict(list)
    for s, d in links:
        out[s].append(d)
    hops = {call_jobs.ENTRY: 0}
    todo = deque([call_jobs.ENTRY])
    while todo:
        v = todo.popleft()
        for w in out[v]:
            if w not in hops:
                hops[w] = hops[v] + 1
                todo.append(w)
    got = {r["id"]: r["hops"] for r in call_jobs.call_reach_from_entry(spark, folder).collect()}
    assert got == hops


def _valid_graph(folder):
    con = duck(folder)
    nodes = con.sql(f"WITH {cost_jobs._VALID_GRAPH} SELECT node_id, CAST(cost AS DOUBLE) FROM vnodes").fetchall()
    links = con.sql(f"WITH {cost_jobs._VALID_GRAPH} SELECT src, dst FROM vlinks").fetchall()
    return {n: c for n, c in nodes}, links


def conserving(cost, links):
    out_deg, ins, indeg = defaultdict(int), defaultdict(list), defaultdict(int)
    for s, d in links:
        out_deg[s] += 1
        ins[d].append(s)
        indeg[d] += 1
    outs = defaultdict(list)
    for s, d in links:
        outs[s].append(d)
    total = dict(cost)
    ready = deque(v for v in cost if indeg[v] == 0)
    left = dict(indeg)
    while ready:
        v = ready.popleft()
        for w in outs[v]:
            total[w] += total[v] / out_deg[v]
            left[w] -= 1
            if left[w] == 0:
                ready.append(w)
    return total


def cumulative(cost, links):
    out_deg, has_in = defaultdict(int), set()
    for s, d in links:
        out_deg[s] += 1
        has_in.add(d)
    cost = dict(cost)
    active = {v: v not in has_in for v in cost}
    senders = set(cost)
    while True:
        inflow = defaultdict(float)
        for s, d in links:
            if s in senders and active[s]:
                inflow[d] += cost[s] / out_deg[s]
        if not inflow:
            return cost
        for d, x in inflow.items():
            cost[d] += x
            active[d] = active[d] or x > 0
        senders = set(inflow)


def test_mode_gap_against_both_replays(spark, folder):
    cost, links = _valid_graph(folder)
    con, cum = conserving(cost, links), cumulative(cost, links)
    got = {r["node_id"]: (r["cumulative"], r["conserving"], r["gap"]) for r in cost_jobs.cost_mode_gap(spark, folder).collect()}
    assert set(got) == set(cost)
    for v, (c, k, g) in got.items():
        assert c == pytest.approx(cum[v], rel=1e-9, abs=1e-6)
        assert k == pytest.approx(con[v], rel=1e-9, abs=1e-6)
        assert g == pytest.approx(cum[v] - con[v], rel=1e-6, abs=1e-5)
