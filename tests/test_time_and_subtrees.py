"""Subtree totals, excess holders, values in force and the refreshed snapshot against plain searches.

All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pytest

from keygraph.operators.changelog import rebuild_state, rollback_writes, valid_changes, values_in_force
from keygraph.operators.locks import excess_holders
from keygraph.operators.subtrees import subtree_totals
from keygraph.plans import snapshot_refresh
from keygraph.plans.snapshot_refresh import merge_segment, read_snapshot, refresh_by_week

START = dt.datetime(2026, 1, 5)
LOG = "seq long, path string, op string, payload string, ts timestamp_ntz, client_id long"


@pytest.fixture(scope="module")
def log_rows():
    """Six weeks of changes to few keys, half of them to one; one in ten arrives up to eight days late."""
    rng = np.random.default_rng(4)
    rows = []
    for seq in range(900):
        late = int(rng.integers(0, 8 * 1440)) if rng.random() < 0.1 else 0
        path = "/hot" if rng.random() < 0.5 else f"/t/{rng.integers(12)}/k"
        op = "delete" if rng.random() < 0.2 else "put"
        payload = None if op == "delete" or rng.random() < 0.15 else f"v{rng.integers(4)}"
        rows.append((7 * seq, path, op, payload, START + dt.timedelta(minutes=65 * seq - late), 1))
    return rows + rows[100:120] + [(9999, "/bad/", "put", "x", START, 1), (10000, "/hot", "PUT", "x", START, 1)]


@pytest.mark.parametrize("limits", [{}, {"whole_key_rows": 0}])
def test_values_in_force_of_odd_rows(spark, limits):
    """Undated changes come before all others; questions without a key or a time have no answer; equal ones each get theirs."""
    day = [START + dt.timedelta(days=n) for n in range(4)]
    log = [(1, "/k", "put", "undated", None), (2, "/k", "put", "", day[1]), (2, "/k", "put", "", day[1]), (3, "/k", "delete", None, day[3]), (4, None, "put", "x", day[0])]
    asks = [(1, "/k", day[0]), (2, "/k", day[1]), (2, "/k", day[1]), (3, "/k", day[3]), (4, "/k", None), (5, None, day[2])]
    clean = spark.createDataFrame(log, "seq long, path string, op string, payload string, ts timestamp_ntz")
    got = values_in_force(spark.createDataFrame(asks, "n long, path string, at timestamp_ntz"), clean, **limits)
    assert sorted((r["n"], r["payload"], r["change_seq"]) for r in got.collect()) == [(1, "undated", 1), (2, "", 2), (2, "", 2)]


def test_subtree_totals(spark):
    paths = ["/a", "/a/b", "/a/b/c", "/a/b/d", "/é/x/y/z", "/a/b", "/a b/c"]
    table = spark.createDataFrame([(p, 1, i) for i, p in enumerate(paths)], "path string, n long, size long")
    want = {}
    for i, path in enumerate(paths):
        parts = path.split("/")
        for k in range(1, len(parts)):
            parent = "/".join(parts[:k]) or "/"
            n, size = want.get(parent, (0, 0))
            want[parent] = (n + 1, size + i)
    assert {r["parent"]: (r["n"], r["size"]) for r in subtree_totals(table, ["n", "size"]).collect()} == want
    assert subtree_totals(table.limit(0), ["n", "size"]).count() == 0


@pytest.mark.parametrize("leases", [1, 3])
def test_excess_holders(spark, leases):
    rng = np.random.default_rng(leases)
    rows = []
    for seq in range(300):
        start = int(rng.integers(0, 400))
        end = None if seq % 20 == 0 else start + int(rng.integers(-2, 12))
        rows.append((seq, f"/locks/{seq % 2}", START + dt.timedelta(minutes=start), None if end is None else START + dt.timedelta(minutes=end)))
    want = set()
    for resource in ("/locks/0", "/locks/1"):
        holders = [0] * 500
        for _, r, a, b in rows:
            if r == resource and b is not None:
                for minute in range((a - START) // dt.timedelta(minutes=1), (b - START) // dt.timedelta(minutes=1)):
                    holders[minute] += 1
        opened = None
        for minute, n in enumerate(holders):
            if n > leases and opened is None:
                opened = minute
            if n <= leases and opened is not None:
                want.add((resource, START + dt.timedelta(minutes=opened), START + dt.timedelta(minutes=minute), max(holders[opened:minute])))
                opened = None
    table = spark.createDataFrame(rows, "seq long, resource string, requested_at timestamp_ntz, released_at timestamp_ntz")
    assert {tuple(r) for r in excess_holders(table, leases, bucket_minutes=30).collect()} == want


@pytest.mark.parametrize("limits", [{}, {"whole_key_rows": 0}, {"whole_key_rows": 300}])
def test_values_in_force(spark, log_rows, limits):
    """With every key ordered as a whole, with all cut into buckets of time, and with the most frequent one cut."""
    good = [r for r in dict.fromkeys(log_rows) if r[2] in ("put", "delete") and r[1] != "/bad/"]
    asks = [(n, path, START + dt.timedelta(minutes=int(m))) for n, (path, m) in enumerate(
        (p, m) for p in ("/hot", "/t/3/k", "/absent") for m in np.random.default_rng(1).integers(-100, 66_000, 150))]
    want = set()
    for n, path, at in asks:
        rows = [r for r in good if r[1] == path and r[4] <= at and (r[2] == "delete" or r[3] is not None)]
        if rows and max(rows)[2] == "put":
            want.add((n, path, max(rows)[3], max(rows)[0]))
    clean = valid_changes(spark.createDataFrame(log_rows, LOG))
    got = values_in_force(spark.createDataFrame(asks, "n long, path string, at timestamp_ntz"), clean, **limits)
    assert {(r["n"], r["path"], r["payload"], r["change_seq"]) for r in got.collect()} == want


@pytest.mark.parametrize("as_of", [-1, 700, 3150, 6000, 9999])
def test_rollback_writes(spark, log_rows, as_of):
    """Keys deleted before, after or on both sides of the position, and puts without a payload on either side."""
    odd = [(700, "/same", "put", "x", START, 1), (700, "/same", "delete", None, START, 1), (5, "/only-deleted", "delete", None, START, 1)]
    odd += [(n, "/goes-on", "put", value, START, 1) for n, value in ((1, "a"), (2, None), (6001, None), (6002, None))]
    raw = log_rows + odd + [(3, "/empty", "put", "", START, 1), (6003, "/empty", "put", None, START, 1), (6004, "/empty", "delete", None, START, 1)]
    old, now = {}, {}
    for seq, path, op, payload, *_ in sorted({r for r in raw if r[2] in ("put", "delete") and r[1] != "/bad/"}, key=lambda r: (r[0], r[2] == "delete")):
        for store in (old, now) if seq <= as_of else (now,):
            value, version = store.pop(path, (None, -1))
            if op == "put":
                store[path] = (value if payload is None else payload, version + 1)
    want = set()
    for path in old.keys() | now.keys():
        (was, _), (value, version) = old.get(path, (None, None)), now.get(path, (None, None))
        if was != value:
            want.add((path, "delete" if was is None else "create" if version is None else "put", was, version))
    assert {tuple(r) for r in rollback_writes(valid_changes(spark.createDataFrame(raw, LOG)), as_of).collect()} == want


def test_a_rollback_moves_only_what_it_needs(spark, scratch, log_rows):
    """The times of the writes are neither read nor shuffled."""
    spark.createDataFrame(log_rows, LOG).write.parquet(f"{scratch}/log")
    plan = rollback_writes(spark.read.parquet(f"{scratch}/log"), 3150)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\bpayload#", plan) and not re.search(r"\bts#", plan)


def test_refreshed_snapshot(spark, scratch, log_rows):
    raw = spark.createDataFrame(log_rows, LOG)
    report = [tuple(r) for r in refresh_by_week(raw, scratch).orderBy("segment").collect()]
    good, before, want = sorted({r for r in log_rows if r[2] in ("put", "delete") and r[1] != "/bad/"}, key=lambda r: r[0]), {}, []
    weeks = sorted({(r[4] - dt.timedelta(days=r[4].weekday())).date() for r in good})
    for week in weeks:
        now = {}
        for _, path, op, payload, ts, _ in good:
            if ts.date() < week + dt.timedelta(days=7):
                if op == "delete":
                    now.pop(path, None)
                else:
                    value, version = now.get(path, (None, -1))
                    now[path] = (value if payload is None else payload, version + 1)
        both = before.keys() & now.keys()
        want.append((week, len(now.keys() - before.keys()), len(before.keys() - now.keys()), sum(before[k] != now[k] for k in both), len(now)))
        before = now
    assert report == want and len(want) > 5
    stored = {r["path"]: (r["payload"], r["version"]) for r in read_snapshot(spark, scratch).collect()}
    whole = {r["path"]: (r["payload"], r["version"]) for r in rebuild_state(valid_changes(raw)).collect()}
    assert stored == whole == before


def test_the_refreshed_log_is_stored_by_week(spark, scratch):
    """A week reads its own rows, not those of the whole log."""
    days = [dt.datetime(2024, 1, day) for day in (1, 3, 8, 16)]
    rows = [(n, f"/k{n}", "put", "v", day, 1) for n, day in enumerate(days)]
    report = refresh_by_week(spark.createDataFrame(rows, "seq long, path string, op string, payload string, ts timestamp_ntz, client_id long"), scratch)
    assert [(r["segment"].day, r["created"], r["keys"]) for r in report.orderBy("segment").collect()] == [(1, 2, 2), (8, 1, 3), (15, 1, 4)]
    assert sum(name.startswith("segment=") for name in os.listdir(f"{scratch}/log")) == 3


def test_a_segment_is_read_once(spark, scratch, monkeypatch):
    """Late deletes, late puts and a late copy are merged over many ranges of the log, from one scan of each segment."""
    plans, cut_lineage = [], snapshot_refresh.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(snapshot_refresh, "cut_lineage", noted)
    monkeypatch.setattr(snapshot_refresh, "RANGE", 4)
    segments = [
        [(n, "/a", "put", f"v{n}") for n in range(0, 40, 2)] + [(n, "/b", "put", None) for n in (1, 5)] + [(50, "/c", "put", "c")],
        [(13, "/a", "delete", None), (60, "/b", "put", ""), (50, "/c", "put", "copy"), (70, "/d", "delete", None)],
        [(39, "/a", "delete", None), (41, "/a", "put", None), (3, "/b", "delete", None), (65, "/d", "put", "d"), (50, "/c", "delete", None)],
        [(40, "/a", "put", "late"), (62, "/b", "put", None), (80, "/d", "put", "d")],
    ]
    want = [
        {"/a": ("v38", 19), "/b": (None, 1), "/c": ("c", 0)},
        {"/a": ("v38", 12), "/b": ("", 2), "/c": ("copy", 0)},
        {"/a": (None, 0), "/b": ("", 1)},
        {"/a": ("late", 1), "/b": ("", 2), "/d": ("d", 0)},
    ]
    for revision, (rows, stored) in enumerate(zip(segments, want, strict=True)):
        spark.createDataFrame(rows, "seq long, path string, op string, payload string").write.parquet(f"{scratch}/arrived{revision}")
        merge_segment(spark.read.parquet(f"{scratch}/arrived{revision}"), scratch, revision)
        assert {r["path"]: (r["payload"], r["version"]) for r in read_snapshot(spark, scratch).collect()} == stored
        assert sum(plan.count(f"arrived{revision}") for plan in plans) == 1
