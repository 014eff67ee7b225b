"""Estimated numbers of callers against exact ones."""

from __future__ import annotations

import os

import pytest

from keygraph.plans import impact
from keygraph.plans.call_jobs import call_impact_job
from keygraph.plans.impact import ancestor_counts


def exact_counts(links):
    receivers = {}
    for s, d in links:
        receivers.setdefault(s, set()).add(d)
    counts = dict.fromkeys({v for link in links for v in link}, 0)
    for start in counts.copy():
        seen, todo = {start}, [start]
        while todo:
            for v in receivers.get(todo.pop(), set()) - seen:
                seen.add(v)
                todo.append(v)
                counts[v] += 1
    return counts


def test_small_graph(spark):
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 6), (5, 6), (6, 4), (7, 7)]
    got = {r["id"]: r["ancestors"] for r in ancestor_counts(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == pytest.approx(exact_counts(links))


def test_call_graph_within_ten_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    exact = exact_counts([(r["src"], r["dst"]) for r in spark.read.parquet(f"{root}/call_links.parquet").collect()])
    got = {r["id"]: r["callers"] for r in call_impact_job(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[v] - n) <= 0.1 * n for v, n in exact.items())


def test_small_parts_are_counted_exactly(spark, monkeypatch):
    # Three parts, a caller of all of them, one of a single part, a callee of all of them and a self-loop.
    links = [(10 * g + a, 10 * g + b) for g in (1, 2, 3) for a, b in ((0, 1), (1, 2), (2, 1), (2, 3), (3, 4), (4, 3))]
    links += [(1, 10 * g + 1) for g in (1, 2, 3)] + [(10 * g + 3, 2) for g in (1, 2, 3)] + [(1, 2), (5, 11), (5, 2), (6, 2), (7, 7), (1, 11), (1, 21)]
    table = spark.createDataFrame(links, "src long, dst long")
    monkeypatch.setattr(impact, "BLOCK", 3)
    estimated = {r["id"]: r["ancestors"] for r in ancestor_counts(table, part_links=2).collect()}
    monkeypatch.setattr(impact, "_sketched_counts", lambda _: pytest.fail("sketches for small parts"))
    assert {r["id"]: r["ancestors"] for r in ancestor_counts(table).collect()} == exact_counts(links) == pytest.approx(estimated, rel=0.1)
