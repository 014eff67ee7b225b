"""Shared lines against a plain version, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from keygraph.llm.line_dedup import LINE, LineRuns, remove_shared_lines

SPACES = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def plain_removal(rows, min_chars=20, min_docs=3):
    holders = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for key in {key_of(line) for line in (text or "").split("\n")}:
                holders.setdefault(key, []).append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if doc_id is None or len(key_of(line)) < min_chars or len(holders[key_of(line)]) < min_docs or max(holders[key_of(line)]) == doc_id
        ]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    lines = [f"this made-up line number {i} is long" for i in range(60)] + [
        "short", "", "   ", "ünïcödé ünïcödé üüü", "ünïcödé ünïcödé üüüü", "EXACTLY twenty chars", "\t exactly TWENTY chars \r", "held by every single document",
    ]
    made_up = [(i, "\n".join(rng.choice(lines, rng.integers(1, 9)).tolist() + ["Held by every single document"])) for i in range(150)]
    odd = [(150, None), (151, ""), (152, "\n\n"), (153, "\n".join(lines * 300)), made_up[7], made_up[7], (None, lines[0]), (None, None), (154, "a\x0bline with an inner tab\tand form\x0cfeed")]
    return made_up + odd


def test_shared_lines(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], "doc_id long, text string, id string, one int, gone string").repartition(6)
    got = remove_shared_lines(docs)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_removal(rows)
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_text_ids(spark, rows):
    named = [(f"d{i}", text) for i, text in rows if i is not None]
    got = remove_shared_lines(spark.createDataFrame(named, "doc_id string, text string"), batches=2)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_removal(named)


def test_runs_hold_each_line_once(spark):
    runs, seen = LineRuns(fan_in=2), set()
    for batch in ([1, 2, 3, 3], [3, 4], [1, 5], [6], [2, 6, 7]):
        new = runs.add(spark.createDataFrame([(10, n, -n) for n in batch], "id long, one long, other long"))
        assert sorted(r["one"] for r in new.collect()) == sorted(set(batch) - seen)
        seen |= set(batch)
    stored = [r["one"] for level in runs.levels for run in level for r in run.collect()]
    assert sorted(stored) == sorted(seen) and max(map(len, runs.levels)) < 2
    assert {r["one"]: r["n"] for r in runs.totals().collect()} == {1: 2, 2: 2, 3: 3, 4: 1, 5: 1, 6: 2, 7: 1}


def test_only_the_new_batch_is_shuffled(spark):
    runs = LineRuns(fan_in=9)
    rows = spark.range(100).selectExpr("id", "id + 1 AS one", "2 * id AS other")
    runs.add(rows)
    runs.add(rows)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merged = runs.levels[0][0].join(runs.levels[0][1].hint("merge"), LINE)
        for plan in (merged, runs.totals()):
            assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
