"""Cost attribution, costliest chains and long roll-ups against plain searches on small graphs."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from keygraph.plans import cost_jobs


def random_graph(seed: int, n: int = 14) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """Costs by id, many of them equal, and links that only lead to larger ids, some repeated."""
    rng = np.random.default_rng(seed)
    pairs = [tuple(sorted(rng.choice(n, 2, replace=False).tolist())) for _ in range(2 * n)]
    return {i: int(c) for i, c in enumerate(rng.integers(-2, 3, n))}, pairs + pairs[:5]


def frames(spark, costs, links):
    return spark.createDataFrame(list(costs.items()), "id long, cost long"), spark.createDataFrame(links, "src long, dst long")


def plain_shares(costs, links):
    def follow(v):
        out = [d for s, d in links if s == v]
        if not out:
            return {v: Fraction(1)}
        total = Counter()
        for d in out:
            for sink, share in follow(d).items():
                total[sink] += share / len(out)
        return total

    return {(v, sink): float(share) for v in costs for sink, share in follow(v).items()}


def plain_chains(costs, links):
    def chains(v):
        into = {s for s, d in links if d == v}
        return [c + [v] for s in into for c in chains(s)] if into else [[v]]

    sinks = set(costs) - {s for s, _ in links}
    return {s: min(chains(s), key=lambda c: (-sum(costs[v] for v in c), c[::-1])) for s in sinks}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attribution_adds_up(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    table = cost_jobs.cost_attribution_job(spark, root)
    sums = table.groupBy("node_id").agg(F.sum("share").alias("s"))
    valid, _ = cost_jobs.validate_nodes(cost_jobs.nodes(spark, root))
    assert sums.count() == valid.count() and sums.where("abs(s - 1) > 1e-9").count() == 0
    total = valid.agg(F.sum(F.col("cost").cast("double"))).first()[0]
    assert table.agg(F.sum("amount")).first()[0] == pytest.approx(total, rel=1e-9)


def test_long_chains_are_followed_to_their_end(spark, scratch):
    """A chain of 120 nodes, made up for the test, takes more than 100 rounds."""
    rows = [(i, "task", str(i), "1", 0, "x", None) for i in range(120)]
    spark.createDataFrame(rows, "node_id long, kind string, action_ref string, cost_text string, legacy_code long, label string, updated_at timestamp_ntz").write.parquet(f"{scratch}/cost_nodes.parquet")
    spark.createDataFrame([(i, i + 1, 1) for i in range(119)], "src long, dst long, attr int").write.parquet(f"{scratch}/cost_links.parquet")
    gap = cost_jobs.cost_mode_gap(spark, scratch)
    assert gap.where("node_id = 119").first()["conserving"] == 120 and gap.where("gap <> 0").count() == 0
    chain = cost_jobs.cost_costliest_chain_job(spark, scratch).first()
    assert chain["path"] == list(range(120)) and chain["chain_cost"] == 120
