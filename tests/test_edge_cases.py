"""Hand-written cases: number texts, scopes, unknown waits, late log rows and deep graphs."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from keygraph.operators.changelog import change_feed, scope
from keygraph.operators.locks import wait_report
from keygraph.streaming import config_streams


def test_root_scope_keeps_every_key(spark):
    rows = scope(spark.createDataFrame([("/a/b",), ("/c",)], "path string"), "/").collect()
    assert {(r["path"], r["rel_path"]) for r in rows} == {("/a/b", "/a/b"), ("/c", "/c")}


def test_a_wait_for_an_entry_never_released_is_unknown(spark):
    at = lambda minute: datetime.datetime(2026, 1, 5, 0, minute)
    rows = [("/l", 1, at(0), None), ("/l", 2, at(1), at(5)), ("/l", 3, at(2), at(9))]
    report = wait_report(spark.createDataFrame(rows, "resource string, seq long, requested_at timestamp, released_at timestamp")).first()
    assert (report["requests"], report["unknown_waits"], report["mean_wait_ms"]) == (3, 1, 180_000.0)


def test_late_rows_revise_the_streamed_feed(spark, scratch):
    rows = [(1, "/k", "put", "a"), (3, "/k", "delete", None), (2, "/k", "delete", None), (4, "/k", "put", "b"), (0, "/k", "put", "z"), (2, "/m", "put", "x"), (1, "/m", "put", "y")]
    log = spark.createDataFrame(rows, "seq long, path string, op string, payload string").withColumn("ts", F.lit("2026-01-05").cast("timestamp_ntz"))
    for part in (log.where("seq in (1, 3)"), log.where("seq = 2"), log.where("seq in (0, 2, 4)")):
        part.write.mode("append").parquet(f"{scratch}/config_changes.parquet")
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/config_changes.parquet")
        config_streams._run(config_streams.stream_change_feed(stream, os.path.join(scratch, "out")))
    got = {tuple(r)[:4] for r in config_streams.read_feed(spark, os.path.join(scratch, "out")).collect()}
    assert got == {tuple(r) for r in change_feed(log).collect()}
    assert ("/k", 3, "deleted", None) not in got
