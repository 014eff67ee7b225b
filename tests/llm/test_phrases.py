"""Phrase mining against a plain version, on rows made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keygraph.llm import phrases
from keygraph.llm.phrases import cohesion, cohesive_phrases


def plain_phrases(rows, longest=3, min_count=10, top=2000):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    covered = set()
    for p, a in candidates.items():
        words = p[1:]
        for k in range(2, len(words)):
            covered |= {q for i in range(len(words) - k + 1) if 100 * a >= 50 * counts[q := (p[0], *words[i : i + k])]}
    found = {}
    for p, a in candidates.items():
        if p not in covered:
            cuts = [(1_000_000 * a * a // (counts[p[: k + 1]] * counts[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]))
    return {
        (lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, best in found.items() for i, (score, a, phrase, left, right) in enumerate(sorted(best)[:top])
    }


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    vocabulary = ["New", "york", "city", "the", "of", "é", "中文", "a.b", "x-y", "tab\tbed", "end.", "so,", "q:r"]
    weights = np.array([6, 6, 4, 9, 7, 3, 2, 1, 2, 1, 2, 2, 1]) / 46
    made_up = [(" ".join(rng.choice(vocabulary, rng.integers(1, 40), p=weights)), str(rng.choice(["en", "fr"]))) for _ in range(300)]
    odd = [(None, "en"), ("", None), ("new york city " * 15, None), (" \t. ,", "fr"), ("only a few", "de"), ("hum drum\n" * 50_000, "en"), made_up[0], made_up[0]]
    return made_up + odd


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases(spark, monkeypatch, rows, top):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 1 << 14)
    table = [(None if i % 9 == 0 else i // 2, *r, "clash", 1) for i, r in enumerate(rows)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, phrase string, n int").repartition(5)
    assert {tuple(r) for r in cohesive_phrases(docs, top=top).collect()} == plain_phrases(rows, top=top)


def test_shared_fingerprints(spark):
    """With 3-bit fingerprints, each one stands for runs of every partition, and no two partitions have a common run."""
    rng = np.random.default_rng(2)
    rows = [(" ".join(rng.choice([f"{w}{part}" for w in "abc"], 200)), "en", part) for part in range(5)]
    docs = spark.createDataFrame(rows, "text string, lang string, doc_id int").repartitionById(5, F.col("doc_id"))
    assert {tuple(r) for r in cohesive_phrases(docs, bits=3).collect()} == plain_phrases([r[:2] for r in rows])


def test_longer_phrases_and_empty_tables(spark, rows):
    docs = spark.createDataFrame([(f"d{i}", *r) for i, r in enumerate(rows)], "doc_id string, text string, lang string")
    assert {tuple(r) for r in cohesive_phrases(docs, longest=5).collect()} == plain_phrases(rows, longest=5)
    assert cohesive_phrases(docs.limit(0)).count() == 0


def test_cohesion_of_large_counts(spark):
    a, b, c = 987_654_321_012_345, 999_999_999_999_999, 987_654_321_012_346
    got = spark.range(1).select(cohesion(F.lit(a), F.lit(b), F.lit(c))).first()[0]
    assert got == 1_000_000 * a * a // (b * c)
