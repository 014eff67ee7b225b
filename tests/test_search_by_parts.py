"""Cycle searches and release stages: small parts searched by themselves give the same rows as rounds over all links."""

import random

import pytest

from keygraph.plans import components, cycles, path_set_cycles

RANDOM = random.Random(5)
# Groups of six vertices that link to each other and to later groups, a caller of everything and a callee of everything.
LINKS = [(10 * g + RANDOM.randrange(6), 10 * g + RANDOM.randrange(6)) for g in range(1, 9) for _ in range(10)]
LINKS += [(10 * g + 1, 10 * g + 12) for g in (1, 2, 5)] + [(1, 10 * g) for g in range(1, 9)] + [(10 * g + 2, 2) for g in range(1, 9)] + [(1, 2), (3, 3)]


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(LINKS, "src long, dst long").cache()


def rows(found):
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("search, rounds", [
    (lambda e, **limit: cycles.simple_cycles(e, 5, **limit), (cycles, "_cycle_rounds")),
    (lambda e, **limit: path_set_cycles.path_set_cycles(e, 6, **limit), (path_set_cycles, "_closed_together")),
    (components.release_order, (components, "_stage_rounds")),
])
def test_small_parts_need_no_rounds(links, monkeypatch, search, rounds):
    together = rows(search(links, part_links=8))
    monkeypatch.setattr(*rounds, lambda *_: pytest.fail("rounds over small parts"))
    assert rows(search(links)) == together != []


def test_parts_that_take_too_many_steps_are_searched_together(links, monkeypatch):
    expected = rows(cycles.simple_cycles(links, 5)), rows(path_set_cycles.path_set_cycles(links, 6))
    monkeypatch.setattr(cycles, "PART_STEPS", 60)
    monkeypatch.setattr(path_set_cycles, "PART_STEPS", 60)
    assert (rows(cycles.simple_cycles(links, 5)), rows(path_set_cycles.path_set_cycles(links, 6))) == expected


def test_too_many_partial_paths_are_an_error(spark):
    dense = spark.createDataFrame([(a, b) for a in range(6) for b in range(6) if a != b], "src long, dst long")
    assert cycles.simple_cycles(dense, 6, max_frontier=10_000).count() == 409
    with pytest.raises(cycles.FrontierTooLarge):
        cycles.simple_cycles(dense, 6, max_frontier=20)
