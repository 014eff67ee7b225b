"""Deadlocks, outcomes of write requests, typed loads and restarts, on rows made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keygraph.operators.updates import judge_updates, outcomes_by_client
from keygraph.plans.cost_jobs import load_nodes_job
from keygraph.plans.lock_jobs import DEADLOCKS_SQL, deadlock_job
from keygraph.streaming.config_streams import config_watch_with_first_values
from tests.compare import assert_same, duck


def test_deadlocks_in_crowded_queues(spark, scratch):
    rng = random.Random(3)
    rows = [(i, f"/l{rng.choice('aaabcdefg')}", rng.choice([None, *range(30)]), rng.choice([None, None, "2026-01-05"])) for i in range(90)]
    table = spark.createDataFrame(rows, "seq long, resource string, client_id long, released_at string")
    table.coalesce(1).write.parquet(f"{scratch}/lock_requests.parquet")
    con = duck(scratch + "/none")
    con.sql(f"CREATE VIEW lock_requests AS SELECT * FROM read_parquet('{scratch}/lock_requests.parquet/*.parquet')")
    found = deadlock_job(table, f"{scratch}/out")
    assert found.count() > 0
    assert_same(found, con, DEADLOCKS_SQL)


def test_outcomes_equal_a_plain_replay(spark):
    rng = random.Random(4)
    state = {f"/k{i}": rng.randrange(3) for i in range(6)}
    requests = [(i, f"/k{rng.randrange(8)}", rng.choice(["put"] * 12 + ["delete", "PUT"]), None, rng.choice([-1, *range(9)]), i // 2) for i in range(300)]
    want, now = {}, dict(state)
    for update_id, path, op, _, expected, _ in requests:
        if op == "PUT":
            want[update_id] = "bad_op"
        elif path not in now:
            want[update_id] = "no_key"
        elif expected in (-1, now[path]):
            want[update_id] = "applied"
            now[path] += 1
            if op == "delete":
                del now[path]
        else:
            want[update_id] = "stale" if expected < now[path] else "ahead"
    updates = spark.createDataFrame(requests + requests[:9], "update_id long, path string, op string, payload string, expected_version int, seq long")
    judged = judge_updates(spark.createDataFrame(list(state.items()), "path string, version int"), updates, bucket_width=16)
    assert {r["update_id"]: r["outcome"] for r in judged.collect()} == want and len(set(want.values())) == 5
    writers = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(1, 1), (999, 7)], "update_id long, client_id long")
    counts = {r["client_id"]: r for r in outcomes_by_client(judged, writers).collect()}
    assert set(counts) == {0, 1, 2, None} and counts[None]["requests"] == 100
    assert all(r["requests"] == sum(r[o] for o in ("applied", "bad_op", "no_key", "stale", "ahead")) for r in counts.values())


def test_load_of_raw_nodes(spark, scratch):
    rows = [(1, "+7", "12e2", 4294967297), (2, " 7", None, 1), (3, "99999999999", "1.5", None), (1, "+7", "12e2", 4294967297)]
    raw = spark.createDataFrame(rows, "node_id long, action_ref string, cost_text string, legacy_code long")
    got = {tuple(r) for r in load_nodes_job(raw, f"{scratch}/a").collect()}
    assert got == {(2, "action_ref", " 7", "not_a_number"), (2, "cost_text", None, "null"), (3, "action_ref", "99999999999", "does_not_fit"), (3, "legacy_code", None, "null")}
    assert [(r[0], r[1], float(r[2]), r[3]) for r in spark.read.parquet(f"{scratch}/a/nodes").collect()] == [(1, 7, 1200.0, 1)]
    with pytest.raises(Exception, match="cannot read (action_ref|cost_text|legacy_code)"):
        load_nodes_job(raw, f"{scratch}/b", strict=True)


def test_restarted_watch_keeps_its_first_values(spark, scratch):
    log = [{"seq": n, "path": path, "op": "put", "payload": "x"} for n, path in [(1, "/a"), (1, "/a"), (2, "/d")]]
    pq.write_table(pa.Table.from_pylist(log), f"{scratch}/config_changes.parquet")
    keys = spark.createDataFrame([("/a",), ("/b",), ("/c",), ("/a",)], "path string")
    state = lambda value: spark.createDataFrame([("/a", value, 0), ("/b", None, 0)], "path string, payload string, version int")
    config_watch_with_first_values(spark, scratch, keys, state("old"), f"{scratch}/out")
    again = config_watch_with_first_values(spark, scratch, keys, state("new"), f"{scratch}/out")
    assert sorted(again.collect()) == [("/a", "change", 1, "x"), ("/a", "first", -1, "old"), ("/c", "first", -1, None)]
