"""Importance resampling against a plain version, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from keygraph.llm.exact_ranks import exact_ranks
from keygraph.llm.importance import draw_like, score_likeness
from keygraph.llm.range_crc import SHORT_BYTES, joined_crcs, range_crcs, with_byte

SCHEMA = "doc_id long, text string, id string, rank int, score int"


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_scores(docs, target):
    s, t = np.zeros(10000, int), np.zeros(10000, int)
    for _, text in docs:
        np.add.at(s, features(text)[1], 1)
    for text in target:
        np.add.at(t, features(text)[1], 1)
    gains = [math.floor(1000 * math.log((int(b) + 1) * (int(s.sum()) + 10000) / ((int(a) + 1) * (int(t.sum()) + 10000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gains[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(able[: 25 * len(able) // 100]):
        row[4] = place + 1
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vocabulary = ["alpha", "Beta", "gamma7", "né", "Ünder", "x", "w" * (SHORT_BYTES + 5), "中文", "o'clock", "re-do"]
    made_up = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 90)))) for i in range(400)]
    odd = [(400, None), (401, ""), (402, " . \n"), (403, "one " * 60_000), (5, made_up[5][1]), (None, "no id " * 20), (None, None)]
    return made_up + odd


def test_scores_and_ranks(spark, rows):
    target = ["alpha beta gamma7", None, "", "x né"]
    docs = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], SCHEMA).repartition(5)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = [tuple(r) for r in score_likeness(docs, benchmark).collect()]
    assert sorted(got, key=str) == plain_scores(rows, target)
    drawn = draw_like(docs, benchmark)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {r[0] for r in got if r[4]}


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(f"d{i}", "word " * 30) for i in range(20)], "doc_id string, text string")
    assert score_likeness(docs, docs.limit(0)).where("rank is not null").count() == 5
    assert score_likeness(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_ranks_with_many_ties(spark, ranges):
    rng = np.random.default_rng(ranges)
    rows = [(int(i), int(s)) for i, s in zip(rng.integers(0, 3000, 5000), rng.integers(0, 4, 5000))]
    table = spark.createDataFrame(rows, "id long, score long").repartition(7)
    got = sorted(exact_ranks(table, len(rows), ranges).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["id"], r["score"]) for r in got] == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_checksums_of_ranges():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 4000, dtype=np.uint8)
    starts = rng.integers(0, 3900, 900)
    ends = starts + rng.integers(0, 99, 900)
    crcs = range_crcs(data, starts, ends)
    assert crcs.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
    joined = joined_crcs(with_byte(crcs[:-1], 32), crcs[1:], (ends - starts)[1:])
    texts = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert joined.tolist() == [zlib.crc32(a + b" " + b) for a, b in zip(texts, texts[1:])]
