"""Streams fed in two deliveries, with a restart between them, equal the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keygraph.operators.changelog import change_feed, valid_changes
from keygraph.plans import config_jobs
from keygraph.streaming import config_streams
from tests.compare import assert_same, duck


@pytest.fixture()
def deliveries(data_dir):
    """A fresh folder holding the first half of the change log (split at the middle
    sequence number), the second half to deliver later, and the full table's folder."""
    src = os.path.join(data_dir, "sf0.001", "config_changes.parquet")
    table = pq.read_table(src)
    middle = pc.approximate_median(table["seq"]).as_py()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(table.filter(pc.less_equal(table["seq"], middle)), os.path.join(folder, "config_changes.parquet"))
    return folder, table.filter(pc.greater(table["seq"], middle)), os.path.dirname(src)


CASES = {
    "feed": (config_streams.config_feed_stream, config_jobs.CHANGE_FEED_SQL),
    "state": (config_streams.config_state_stream, config_jobs.TOMBSTONE_STATE_SQL),
    "watch": (config_streams.config_watch, config_jobs.WATCHED_KEY_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_survives_restart(spark, deliveries, name):
    folder, second, full = deliveries
    job, sql = CASES[name]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job(spark, folder, out)
    pq.write_table(second, os.path.join(folder, "config_changes-2.parquet"))
    result = job(spark, folder, out)
    assert_same(result, duck(full), sql)


def test_watch_of_a_key_table_survives_restart(spark, deliveries):
    folder, second, full = deliveries
    keys = spark.read.parquet(os.path.join(full, "config_state.parquet")).select("path")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    config_streams.config_watch_listed(spark, folder, keys, out)
    pq.write_table(second, os.path.join(folder, "config_changes-2.parquet"))
    result = config_streams.config_watch_listed(spark, folder, keys, out)
    assert result.count() > 0
    assert_same(result, duck(full), config_jobs.LISTED_KEYS_EVENTS_SQL)


def test_late_rows_revise_the_feed_and_deletes_have_no_value(spark, scratch):
    """The second delivery, made up for the test, holds copies and rows from before those of the first one."""
    schema = "seq long, path string, op string, payload string, ts timestamp_ntz, client_id long"
    hot = [(n, "/hot", "put" if n % 3 else "delete", f"v{n}", None, 1) for n in range(0, 3 * config_streams.ORDER_BUCKET, 97)]
    late, early = hot[::2] + [(5, "/b", "put", "new", None, 1)], hot[1::2] + hot[:9] + [(2, "/b", "put", None, None, 1), (9, "/b", "delete", "left over", None, 1)]
    folder, out = f"{scratch}/tables", f"{scratch}/out"
    os.makedirs(folder)
    for name, rows in (("config_changes", late), ("config_changes-2", early)):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet")
        feed = config_streams.config_feed_stream(spark, folder, f"{out}/feed")
        state = config_streams.config_state_stream(spark, folder, f"{out}/state")
    everything = spark.createDataFrame(late + early, schema)
    want = change_feed(valid_changes(everything), carry=["ts"])
    assert sorted(map(tuple, feed.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert [tuple(r) for r in state.where("path = '/b'").collect()] == [("/b", 9, "delete", None)]


def test_feed_reads_deliveries_that_are_folders_of_files(spark, deliveries):
    assert_folders_are_read(spark, deliveries, "feed")


def assert_folders_are_read(spark, deliveries, name):
    """A table written by Spark is a folder whose files do not carry the table's name."""
    first, second, full = deliveries
    folder, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job, sql = CASES[name]
    spark.read.parquet(f"{first}/config_changes.parquet").repartition(3).write.parquet(f"{folder}/config_changes.parquet")
    job(spark, folder, out)
    spark.createDataFrame(second).repartition(2).write.parquet(f"{folder}/config_changes-2.parquet")
    assert_same(job(spark, folder, out), duck(full), sql)


@pytest.mark.parametrize("name", ["state", "watch"])
def test_state_and_watch_read_deliveries_that_are_folders_of_files(spark, deliveries, name):
    assert_folders_are_read(spark, deliveries, name)


def test_latest_values_are_kept_outside_the_heap(spark, deliveries):
    """RocksDB writes its state as zip files, the store on the heap as delta files only."""
    folder, _, _ = deliveries
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    config_streams.config_state_stream(spark, folder, out)
    kept = [name for _, _, names in os.walk(f"{out}/_checkpoints/latest/state") for name in names]
    assert any(name.endswith(".zip") for name in kept)
