"""Batch queries plan without Python functions, Cartesian products or nested-loop joins."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from keygraph.plans.hot_keys import lay_out
from keygraph.session import next_round
from tests.test_reference_sql import CASES

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")
STREAMS = {"config_watch_job", "config_watch_scoped_stream", "config_state_stream_job", "config_feed_stream_job"}


@pytest.mark.parametrize("name", sorted(set(CASES) - STREAMS))
def test_batch_plan_stays_in_the_jvm(spark, data_dir, name):
    query, _ = CASES[name]
    plan = query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan]


def test_rounds_leave_the_state_in_place(spark):
    """A join of the kept state with new messages shuffles the messages only."""
    state, n = next_round(spark.range(1000).withColumn("v", F.lit(1)).repartition("id").sortWithinPartitions("id"), F.col("id") < 10)
    assert n == 10
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        messages = spark.range(500).groupBy((F.col("id") % 7).alias("id")).count()
        joined = state.join(messages.hint("merge"), "id", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_size_estimates_do_not_grow_from_round_to_round(spark, capsys):
    """Each round joins the state with itself; estimates that multiply get twice as many digits every time."""
    state = spark.range(100).withColumn("v", F.lit(1)).repartition("id")
    for _ in range(4):
        messages = state.select("id", F.col("v").alias("m")).join(state.select("id"), "id")
        state, _ = next_round(state.join(messages, "id").select("id", F.greatest("v", "m").alias("v")), F.col("v") > 0)
    capsys.readouterr()
    state.explain("cost")
    sizes = re.findall(r"sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out)
    assert sizes and set(sizes) <= {"B", "KiB"}


def test_joins_with_laid_out_links_collect_nothing_on_the_driver(spark):
    links = spark.range(100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    joined = lay_out(links, "src", "dst").join(spark.range(3).withColumnRenamed("id", "src"))
    assert joined.count() == 3
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
