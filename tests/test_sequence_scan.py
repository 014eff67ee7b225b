"""The bucketed per-key scan equals a plain ordered pass, whatever the bucket width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keygraph.operators.sequence import Lag, RunningCount, sequence_scan


def make_rows(seed: int):
    """Made-up log rows: one hot key with most rows, a few small keys, resets now and then."""
    rng = random.Random(seed)
    rows, seq = [], 0
    for _ in range(300):
        seq += rng.randrange(1, 5)
        key = "hot" if rng.random() < 0.7 else f"k{rng.randrange(4)}"
        rows.append((key, seq, rng.randrange(0, 3), rng.random() < 0.1, f"v{seq}"))
    return rows


def plain_pass(rows, depth):
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        total, since_reset = 0, 0
        for i, (k, seq, value, reset, label) in enumerate(rs):
            if reset:
                held, since_reset = since_reset, 0
            else:
                held = since_reset
                since_reset += value
            prev = rs[i - depth][4] if i >= depth else None
            out[(k, seq)] = (total, held, prev)
            total += value
    return out


@pytest.mark.parametrize("seed,width", [(1, 3), (2, 7), (3, 1 << 18)])
def test_bucketed_scan_equals_plain_pass(spark, seed, width):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "key string, seq long, value int, reset boolean, label string")
    scanned = sequence_scan(
        df, ["key"], ["seq"],
        counts={"total": RunningCount(F.col("value")), "held": RunningCount(F.col("value"), reset=F.col("reset"))},
        lags={"prev": Lag("label", 2)},
        bucket_width=width,
    )
    got = {(r["key"], r["seq"]): (r["total"], r["held"], r["prev"]) for r in scanned.collect()}
    assert got == plain_pass(rows, 2)
