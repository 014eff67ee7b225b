"""The ordered replay of versioned writes against a plain Python replay of the same rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from keygraph.plans.config_jobs import config_replay_updates_job


def brute_force_replay(state: pd.DataFrame, updates: pd.DataFrame) -> dict:
    store = {r.path: [r.payload, int(r.version), 0] for r in state.itertuples()}
    valid = updates[updates["op"].isin(["put", "delete"])].drop_duplicates()
    for r in valid.sort_values("seq", kind="stable").itertuples():
        cur = store.get(r.path)
        if cur is None or not (r.expected_version == -1 or r.expected_version == cur[1]):
            continue
        if r.op == "delete":
            del store[r.path]
            continue
        cur[0] = None if pd.isna(r.payload) else r.payload
        cur[1] += 1
        cur[2] += 1
    return {k: (None if v[0] is None or (isinstance(v[0], float) and pd.isna(v[0])) else v[0], v[1], v[2]) for k, v in store.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    state = pd.read_parquet(os.path.join(root, "config_state.parquet"))
    updates = pd.read_parquet(os.path.join(root, "config_updates.parquet"))
    want = brute_force_replay(state, updates)
    got = {r["path"]: (r["payload"], r["version"], r["applied"]) for r in config_replay_updates_job(spark, root).collect()}
    assert got == want


def _random_log(rng, keys, per_key):
    """Made-up write requests: writers that mostly know the current version, some stale,
    some ahead, some wildcard, and a few deletes, so applied chains run long."""
    state, updates, seq, uid = [], [], 0, 0
    for k in range(keys):
        path, version = f"/k{k}", rng.randrange(0, 4)
        state.append((path, "start", version))
        v = version
        for _ in range(per_key):
            seq += rng.randrange(1, 4)
            uid += 1
            roll = rng.random()
            e = -1 if roll < 0.15 else v if roll < 0.75 else v - rng.randrange(1, 3) if roll < 0.9 else v + rng.randrange(1, 3)
            op = "delete" if rng.random() < 0.01 else "put"
            payload = None if rng.random() < 0.05 else f"p{uid}"
            updates.append((uid, path, op, payload, e, seq))
            if e == -1 or e == v:
                v += 1
    return state, updates


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_random_logs_small_buckets(spark, seed):
    import random

    from keygraph.operators.updates import replay_updates

    rng = random.Random(seed)
    state, updates = _random_log(rng, keys=3, per_key=150)
    state_pd = pd.DataFrame(state, columns=["path", "payload", "version"])
    upd_pd = pd.DataFrame(updates, columns=["update_id", "path", "op", "payload", "expected_version", "seq"])
    want = brute_force_replay(state_pd, upd_pd)
    s = spark.createDataFrame(state, "path string, payload string, version int")
    u = spark.createDataFrame(updates, "update_id long, path string, op string, payload string, expected_version int, seq long")
    got = {r["path"]: (r["payload"], r["version"], r["applied"]) for r in replay_updates(s, u, bucket_width=8).collect()}
    assert got == want
    assert max(v[2] for v in want.values()) > 32 if want else True
