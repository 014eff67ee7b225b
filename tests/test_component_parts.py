"""Strong components: small parts are searched by themselves, larger ones by label rounds, with the same labels."""

import pytest

from keygraph.plans import components, parts
from keygraph.plans.components import strong_components

# A chain of two-way pairs, a ring of five with a way out, a self-loop, a repeated link and a link between two sinks.
PAIRS = [link for i in range(0, 40, 2) for link in ((i, i + 1), (i + 1, i), (i + 1, i + 2))]
RING = [(100, 104), (104, 103), (103, 102), (102, 101), (101, 100), (101, 7), (200, 200), (100, 104), (300, 301)]
EXPECTED = {i: i - i % 2 for i in range(41)} | {i: 100 for i in range(100, 105)} | {200: 200, 300: 300, 301: 301}


def labels(spark, **limit):
    found = strong_components(spark.createDataFrame(PAIRS + RING, "src long, dst long"), **limit).collect()
    assert len(found) == len(EXPECTED)
    return {r["id"]: r["component"] for r in found}


def test_small_parts_need_no_label_rounds(spark, monkeypatch):
    monkeypatch.setattr(components, "_propagate", lambda *_: pytest.fail("label rounds over small parts"))
    assert labels(spark) == EXPECTED


def test_large_parts_get_the_same_labels(spark):
    assert labels(spark, part_links=5) == EXPECTED


def test_parts_that_go_on_in_the_next_batch(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert labels(spark) == EXPECTED
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_only_groups_that_several_batches_meet_go_through_the_rounds(spark, monkeypatch):
    rounds, asked = parts.components, []
    monkeypatch.setattr(parts, "components", lambda links: asked.append(links.count()) or rounds(links))
    assert labels(spark) == EXPECTED
    assert asked[0] < 20
