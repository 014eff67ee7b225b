"""Hub vertices split over several parts give the same results as unsplit plans."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F
from keygraph.plans.cycles import simple_cycles
from keygraph.plans.hot_keys import HOT_ROWS_CONF, PART, ROWS_PER_PARTITION_CONF, HotKeys, lay_out


@contextlib.contextmanager
def small_thresholds(spark, hot_rows: int, rows_per_partition: int = 16):
    """Thresholds low enough that the tiny test graphs get several partitions and hot keys."""
    settings = {HOT_ROWS_CONF: str(hot_rows), ROWS_PER_PARTITION_CONF: str(rows_per_partition)}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hub_edges(spark):
    """Rings of three plus two hubs: 0 calls every ring vertex, every ring vertex calls 99."""
    edges = []
    for base in range(1, 40, 3):
        a, b, c = base, base + 1, base + 2
        edges += [(a, b), (b, c), (c, a), (0, a), (0, b), (0, c), (a, 99), (b, 99), (c, 99)]
    edges += [(99, 100), (100, 99), (0, 0), (0, 1)]
    return spark.createDataFrame(edges, "src long, dst long")


def test_hot_keys_are_bounded_and_found(spark):
    e = hub_edges(spark)
    with small_thresholds(spark, 4):
        hot = HotKeys.of(e, "src", partitions=8)
    rows = {r["src"]: r["_ways"] for r in hot.table.collect()}
    assert set(rows) == {0}
    assert 1 < rows[0] <= 8


def test_layout_joins_without_moving_edges(spark):
    e = hub_edges(spark)
    with small_thresholds(spark, 4):
        laid = lay_out(e, "src", "dst")
    assert laid.hot is not None
    parts = laid.edges.where(F.col("src") == 0).select(PART).distinct().count()
    assert parts > 1
    assert laid.edges.rdd.getNumPartitions() > 1
    front = spark.createDataFrame([(0,), (1,)], "src long")
    joined = laid.join(front)
    assert sorted((r["src"], r["dst"]) for r in joined.collect()) == sorted(
        (r["src"], r["dst"]) for r in e.where(F.col("src").isin(0, 1)).collect()
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = laid.join(front)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # only the frontier is shuffled; the laid-out edges keep their partitioning
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort ") == 1


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
