"""Rebuilt snapshots replace those of earlier runs to the same folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keygraph.plans.config_jobs import config_rebuild_state_job, rebuild_state_job
from keygraph.session import table_folder
from keygraph.sources.tables import publish_table, read_published

LOG = "seq long, path string, op string, payload string, ts timestamp_ntz, client_id string"


def test_second_run_replaces_the_first(spark, scratch):
    first = spark.createDataFrame([(1, "/a", "put", "x", None, "c"), (2, "a", "put", "y", None, "c")], LOG)
    second = spark.createDataFrame([(1, "/a", "put", "x", None, "c"), (3, "/a", "put", "z", None, "c"), (4, "/b", "set", "y", None, "c")], LOG)
    rebuild_state_job(first, scratch)
    assert [(r["seq"], r["reason"]) for r in read_published(spark, f"{scratch}/quarantine").collect()] == [(2, "bad_path")]
    rebuild_state_job(second, scratch)
    assert [tuple(r)[:3] for r in read_published(spark, f"{scratch}/snapshot").collect()] == [("/a", "z", 1)]
    assert [(r["seq"], r["reason"]) for r in read_published(spark, f"{scratch}/quarantine").collect()] == [(4, "bad_op")]


def test_failed_run_leaves_the_previous_table(spark, scratch):
    publish_table(spark.range(3), f"{scratch}/t")
    with pytest.raises(Exception, match="made to fail"):
        publish_table(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), f"{scratch}/t")
    assert read_published(spark, f"{scratch}/t").count() == 3


def test_registered_rebuild_replaces_its_snapshot(spark, scratch):
    spark.createDataFrame([(1, "/a", "put", "x", None, "c")], LOG).write.parquet(f"{scratch}/config_changes.parquet")
    folder = table_folder(spark, "config_rebuild_state", scratch)
    for _ in range(2):
        config_rebuild_state_job(spark, scratch)
    assert [tuple(r)[:3] for r in read_published(spark, f"{folder}/snapshot").collect()] == [("/a", "x", 0)]
    assert spark.read.parquet(f"{folder}/snapshot/published").count() == 2
