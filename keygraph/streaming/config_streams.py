"""Structured Streaming jobs over a configuration change log.

All jobs read the log's Parquet files as a stream, run with a checkpoint folder so a
stopped job resumes where it left off, and write to file sinks, which commit each
micro-batch exactly once. Redelivered copies of a change are identical rows with the
same ``seq``; the readers of the outputs take each ``seq`` (or key) once, so copies that
arrive in different micro-batches do not repeat an event and the jobs need no unbounded
de-duplication state.

* :func:`watch_key` -- every new value of one key, null on delete (stateless).
* :func:`watch_scope` -- every new value under one subtree, keys relative to it (stateless).
* :func:`track_latest` -- the latest row per key with deletes kept as tombstones: a
  streaming aggregation holding one state row per key; it keeps the highest ``seq``, so
  arrival order does not matter and a late put never revives a deleted key.
* :func:`stream_change_feed` -- created / changed / deleted events per key; the order of
  each key's rows is kept in the state store, so late rows revise the events after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keygraph.functions.keys import relative_key, valid_key, valid_op, within_scope
from keygraph.operators.changelog import event_kind, lookup
from keygraph.sources.tables import is_published, publish_table, read_published, stream_table

WATCHED_KEY = "/shared/feature-flags"
# Log files read per micro-batch; it bounds a micro-batch.
FILES_PER_TRIGGER = 64


def _file_sink(df: DataFrame, out: str, checkpoint: str, mode: str = "append"):
    return (
        df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode(mode).trigger(availableNow=True).start()
    )


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start_stateful(updates: DataFrame, append, checkpoint: str):
    """Start a streaming aggregation with its state in RocksDB; ``append`` gets the changed rows of each micro-batch."""
    conf = updates.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
        return writer.trigger(availableNow=True).start()
    finally:
        conf.set(_STATE_STORE, before)


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def watch_key(changes: DataFrame, out: str, key: str = WATCHED_KEY) -> list:
    """Start the watch of ``key``: values to ``out/events``, and the log's rows with an invalid op to ``out/quarantine``.

    An event is a delete (value null; every delete emits, also of an absent key) or a put
    with a payload. Returns the started queries.
    """
    mine = changes.where(F.col("path") == key)
    ok = valid_op(F.col("op"))
    events = mine.where(ok & ((F.col("op") == "delete") | F.col("payload").isNotNull())).select(
        "seq", "path", "op", F.when(F.col("op") == "put", F.col("payload")).alias("value"), "ts"
    )
    bad = changes.where(~ok)
    return [
        _file_sink(events, f"{out}/events", f"{out}/_checkpoints/events"),
        _file_sink(bad, f"{out}/quarantine", f"{out}/_checkpoints/quarantine"),
    ]


def watch_keys(changes: DataFrame, keys: DataFrame, out: str) -> list:
    """Start the watch of every key listed in the static frame ``keys`` (a ``path`` column).

    Events ``(seq, path, op, value)`` go to ``out/events`` as in :func:`watch_key`. The
    watched keys are kept by a stream-static left semi join, so the key list can be a
    table of any size: Spark broadcasts it when it is small and shuffles both sides
    otherwise.
    """
    ok = valid_op(F.col("op"))
    mine = changes.join(keys.select("path").distinct(), "path", "left_semi")
    events = mine.where(ok & ((F.col("op") == "delete") | F.col("payload").isNotNull())).select(
        "seq", "path", "op", F.when(F.col("op") == "put", F.col("payload")).alias("value")
    )
    return [_file_sink(events, f"{out}/events", f"{out}/_checkpoints/events")]


def config_watch_listed(spark: SparkSession, root: str, keys: DataFrame, out: str) -> DataFrame:
    """Watch the keys of ``keys`` in ``root``'s change log; returns the committed events."""
    _run(watch_keys(stream_table(spark, root, "config_changes", FILES_PER_TRIGGER), keys, out))
    return read_events(spark, out, "seq long, path string, op string, value string", ["seq"])


def watch_scope(changes: DataFrame, out: str, prefix: str) -> list:
    """Start the watch of a subtree: ``(seq, rel_path, op, value)`` to ``out/events``."""
    ok = valid_op(F.col("op")) & valid_key(F.col("path")) & within_scope(F.col("path"), prefix)
    events = changes.where(ok & ((F.col("op") == "delete") | F.col("payload").isNotNull())).select(
        "seq", relative_key(F.col("path"), prefix).alias("rel_path"), "op",
        F.when(F.col("op") == "put", F.col("payload")).alias("value"),
    )
    return [_file_sink(events, f"{out}/events", f"{out}/_checkpoints/events")]


def track_latest(changes: DataFrame, out: str) -> list:
    """Start the latest-row-per-key aggregation; each micro-batch appends its updated keys to ``out/updates``.

    The state holds the value of every key, so it lies in RocksDB, where it may outgrow memory.
    """
    ok = valid_op(F.col("op")) & valid_key(F.col("path")) & ~((F.col("op") == "put") & F.col("payload").isNull())
    value = F.when(F.col("op") == "put", F.col("payload")).alias("payload")
    latest = changes.where(ok).groupBy("path").agg(F.max_by(F.struct("seq", "op", value), F.col("seq")).alias("last"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("path", "last.seq", "last.op", "last.payload").withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            f"{out}/updates"
        )

    return [_start_stateful(latest, append, f"{out}/_checkpoints/latest")]


_ROWS_SCHEMA = "path string, seq long, op string, payload string, ts timestamp_ntz"
_ORDER_SCHEMA = "path string, bucket long, entries array<struct<seq: bigint, put: boolean>>, batch_id long"
# Log positions whose order is kept in one state entry of the change feed.
ORDER_BUCKET = 1 << 12


def stream_change_feed(changes: DataFrame, out: str) -> list:
    """Start the change feed: valid rows go to ``out/rows``, their order within each key to ``out/order``.

    Rows may arrive in any order. What an event is depends only on the row before it, so a
    late row can change the events after it. The state store keeps the order of the rows,
    without their values, in one entry for each key and range of log positions: a hot key
    is spread over many entries, redelivered copies count once, and no micro-batch
    reads earlier rows again. Each one appends the entries that it changed, and
    :func:`read_feed` takes their last revisions. The state lies in RocksDB, so it may
    outgrow memory.
    """
    rows = changes.where(valid_op(F.col("op")) & valid_key(F.col("path"))).select("path", "seq", "op", "payload", "ts")
    bucket = F.floor(F.col("seq") / ORDER_BUCKET).alias("bucket")
    order = rows.groupBy("path", bucket).agg(F.collect_set(F.struct("seq", (F.col("op") == "put").alias("put"))).alias("entries"))

    def append(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.select("path", "bucket", F.array_sort("entries").alias("entries"), F.lit(batch_id).cast("long").alias("batch_id"))
        ordered.write.mode("append").parquet(f"{out}/order")

    kept = _start_stateful(order, append, f"{out}/_checkpoints/order")
    return [kept, _file_sink(rows, f"{out}/rows", f"{out}/_checkpoints/rows")]


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """``(path, seq, kind, value, ts)``: every event of :func:`stream_change_feed`, as known by now."""
    revisions = spark.read.schema(_ORDER_SCHEMA).parquet(f"{out}/order")
    last = revisions.groupBy("path", "bucket").agg(F.max_by("entries", "batch_id").alias("entries"))
    # One row for each key and bucket: the last row of the bucket before decides on the first one here.
    carried = last.withColumn("carry", F.lag(F.expr("element_at(entries, -1).put")).over(Window.partitionBy("path").orderBy("bucket")))
    judged = carried.select("path", F.explode(F.expr(
        "transform(entries, (e, i) -> struct(e.seq AS seq, coalesce(if(i = 0, carry, entries[i - 1].put), false) AS existed))"
    )).alias("e")).select("path", "e.*")
    rows = spark.read.schema(_ROWS_SCHEMA).parquet(f"{out}/rows").dropDuplicates(["path", "seq"])
    return rows.join(judged, ["path", "seq"]).select(
        "path", "seq", event_kind(F.col("existed")).alias("kind"), F.when(F.col("op") == "put", F.col("payload")).alias("value"), "ts"
    ).where(F.col("kind").isNotNull())


def read_events(spark: SparkSession, out: str, schema: str, key: list[str]) -> DataFrame:
    """The committed output of an event stream, each key once."""
    return spark.read.schema(schema).parquet(f"{out}/events").dropDuplicates(key)


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """Compact the appended updates of :func:`track_latest` into one row per key."""
    ups = spark.read.schema("path string, seq long, op string, payload string, batch_id long").parquet(f"{out}/updates")
    last = ups.groupBy("path").agg(F.max_by(F.struct("seq", "op", "payload"), F.col("seq")).alias("l"))
    return last.select("path", "l.seq", "l.op", "l.payload")


def config_watch(spark: SparkSession, root: str, out: str) -> DataFrame:
    _run(watch_key(stream_table(spark, root, "config_changes", FILES_PER_TRIGGER), out))
    return read_events(spark, out, "seq long, path string, op string, value string, ts timestamp_ntz", ["seq"])


def config_watch_scoped(spark: SparkSession, root: str, out: str, prefix: str) -> DataFrame:
    _run(watch_scope(stream_table(spark, root, "config_changes", FILES_PER_TRIGGER), out, prefix))
    return read_events(spark, out, "seq long, rel_path string, op string, value string", ["seq"])


def config_state_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    _run(track_latest(stream_table(spark, root, "config_changes", FILES_PER_TRIGGER), out))
    return read_latest(spark, out)


def config_feed_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    _run(stream_change_feed(stream_table(spark, root, "config_changes", FILES_PER_TRIGGER), out))
    return read_feed(spark, out)


def config_watch_job(spark: SparkSession, root: str) -> DataFrame:
    """Watch the shared feature-flag key of ``root``'s change log into a fresh run folder."""
    from keygraph.session import run_folder

    return config_watch(spark, root, run_folder(spark, "config_watch"))


def config_watch_scoped_stream(spark: SparkSession, root: str) -> DataFrame:
    """Watch the first tenant's subtree of ``root``'s change log into a fresh run folder."""
    from keygraph.plans.config_jobs import TENANT_PREFIX
    from keygraph.session import run_folder

    return config_watch_scoped(spark, root, run_folder(spark, "config_watch_scoped"), TENANT_PREFIX)


def config_state_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest value of every key kept from the change stream, deletes as tombstones, resumable."""
    from keygraph.session import run_folder

    return config_state_stream(spark, root, run_folder(spark, "config_state_stream"))


def config_feed_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The change feed of every key emitted from the change stream, resumable."""
    from keygraph.session import run_folder

    return config_feed_stream(spark, root, run_folder(spark, "config_feed_stream"))


def config_watch_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every new value of the keys that the store snapshot lists, as their watchers would see them."""
    from keygraph.session import run_folder
    from keygraph.sources.tables import read_table

    return config_watch_listed(spark, root, read_table(spark, root, "config_state"), run_folder(spark, "config_watch_snapshot_keys"))


def config_watch_with_first_values(spark: SparkSession, root: str, keys: DataFrame, state: DataFrame, out: str) -> DataFrame:
    """Watch ``keys``, starting from what ``state`` holds: ``(path, origin, seq, value)``.

    The first start notes the keys and their values in ``out/watched``; restarts go on with
    these. A key has a 'first' row with ``seq`` -1, null if ``state`` lacks it; a key that is
    there without a value has none. Every new value follows as a 'change'.
    """
    if not is_published(spark, f"{out}/watched"):
        publish_table(lookup(keys, state), f"{out}/watched")
    watched = read_published(spark, f"{out}/watched")
    _run(watch_keys(stream_table(spark, root, "config_changes", FILES_PER_TRIGGER), watched, out))
    changes = read_events(spark, out, "seq long, path string, op string, value string", ["path", "seq"])
    first = watched.where("not present or payload is not null")
    return first.select("path", F.lit("first").alias("origin"), F.lit(-1).cast("long").alias("seq"), F.col("payload").alias("value")).unionByName(
        changes.select("path", F.lit("change").alias("origin"), "seq", "value")
    )


def config_watch_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Watch every key that write requests name: its snapshot value first, then each new value."""
    from keygraph.session import run_folder
    from keygraph.sources.tables import read_table

    keys, state = read_table(spark, root, "config_updates"), read_table(spark, root, "config_state")
    return config_watch_with_first_values(spark, root, keys, state, run_folder(spark, "config_watch_keys"))
