"""Lock-hold overlaps against an all-pairs check on hand-made entries."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from keygraph.operators.locks import overlapping_holds


def _ts(ms):
    return dt.datetime(2026, 1, 5) + dt.timedelta(milliseconds=ms)


def brute_force(rows):
    out = set()
    for (r1, q1, s1, e1), (r2, q2, s2, e2) in itertools.combinations(rows, 2):
        if r1 != r2 or e1 is None or e2 is None or e1 <= s1 or e2 <= s2:
            continue
        shared = min(e1, e2) - max(s1, s2)
        if shared > 0:
            out.add((r1, min(q1, q2), max(q1, q2), float(shared)))
    return out


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 160):
        start = rng.randrange(0, 400_000)
        length = rng.choice([0, 1, 500, 20_000, 59_999, 60_000, 250_000])
        rows.append((rng.choice(["/locks/a", "/locks/b"]), seq, start, start + length))
    # touching intervals share no instant; equal starts and a never-released entry
    rows += [("/locks/c", 200, 0, 60_000), ("/locks/c", 201, 60_000, 120_000), ("/locks/c", 202, 0, 30_000), ("/locks/c", 203, 10, None)]
    df = spark.createDataFrame(
        [(r, q, _ts(s), None if e is None else _ts(e)) for r, q, s, e in rows],
        "resource string, seq long, requested_at timestamp_ntz, released_at timestamp_ntz",
    )
    got = {(r["resource"], r["first_seq"], r["second_seq"], r["overlap_ms"]) for r in overlapping_holds(df, bucket_ms=60_000).collect()}
    assert got == brute_force(rows)
    assert len(overlapping_holds(df, bucket_ms=60_000).collect()) == len(got)


def test_long_holds_match_all_pairs_with_few_rows(spark):
    """Holds from a millisecond to four months on one resource, also starting before 1970."""
    rng = random.Random(8)
    month = 30 * 86_400_000
    lengths = [1, 59_999, 60_001, 240_000, 86_400_000, month, 4 * month]
    rows = [("/locks/a", seq, start := rng.randrange(0, 5 * month), start + rng.choice(lengths)) for seq in range(80)]
    rows.append(("/locks/a", 80, -2_000_000_000_000, 4 * month))
    df = spark.createDataFrame(
        [(r, q, _ts(s), _ts(e)) for r, q, s, e in rows],
        "resource string, seq long, requested_at timestamp_ntz, released_at timestamp_ntz",
    )
    got = [(r["resource"], r["first_seq"], r["second_seq"], r["overlap_ms"]) for r in overlapping_holds(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows)
