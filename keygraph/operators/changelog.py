"""Keyed change logs: validation, latest state, change feeds, versions and snapshots.

A change log has one row per change: ``path`` (a slash-separated key), ``seq`` (the log
position; the order of changes), ``op`` ('put' or 'delete'), ``payload`` (the new value
of a put), plus carried columns such as ``ts`` and ``client_id``. A snapshot (state
table) has one row per key: ``path``, ``payload``, ``version``.

Rules shared by every operator here:

* only ops exactly 'put' or 'delete' and well-formed keys count (:func:`clean_log`);
* order is by ``seq``, never by the writer's clock;
* a put with a null payload changes no value but the key exists afterwards and its
  version advances; writing the same value again is still a change;
* a delete of an absent key changes nothing.

Everything that depends on the row before (feed kinds, versions, repeated values) goes
through :func:`keygraph.operators.sequence.sequence_scan`, which stays balanced when one
key holds a large share of the log; per-key results are partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keygraph.functions.keys import relative_key, split_key, valid_key, valid_op, within_scope
from keygraph.operators.sequence import DEFAULT_BUCKET_WIDTH, Lag, RunningCount, sequence_scan

BAD_OP = "bad_op"
BAD_PATH = "bad_path"
DELETE_WITH_PAYLOAD = "delete_with_payload"

#: Changes and questions of one key that a single task puts in order of time.
WHOLE_KEY_ROWS = 1 << 16


def _reason(strict_deletes: bool) -> Column:
    reason = F.when(~valid_op(F.col("op")), F.lit(BAD_OP)).when(~valid_key(F.col("path")), F.lit(BAD_PATH))
    if strict_deletes:
        reason = reason.when((F.col("op") == "delete") & F.col("payload").isNotNull(), F.lit(DELETE_WITH_PAYLOAD))
    return reason


def clean_log(changes: DataFrame, strict_deletes: bool = False, check_paths: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split a raw change log into ``(clean, quarantine)``.

    Exact repeated rows (redelivered copies) count once. A row is quarantined with a
    ``reason``: 'bad_op' (anything but exactly 'put'/'delete'), 'bad_path' (no leading
    '/', an empty segment or a trailing '/'), and with ``strict_deletes`` also
    'delete_with_payload'. Both outputs keep the input columns unchanged.
    """
    distinct = changes.dropDuplicates()
    if not check_paths:
        reason = F.when(~valid_op(F.col("op")), F.lit(BAD_OP))
    else:
        reason = _reason(strict_deletes)
    tagged = distinct.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def valid_changes(changes: DataFrame) -> DataFrame:
    """The clean log alone: valid ops and keys, exact repeats once."""
    return clean_log(changes)[0]


def latest_state(clean: DataFrame, as_of: int | Column | None = None) -> DataFrame:
    """Current value per key: ``(path, payload, seq)`` for keys present at the end.

    Null puts are ignored; per key the row with the highest ``seq`` wins, and a delete
    leaves the key absent. With ``as_of`` only rows with ``seq <= as_of`` count.
    """
    rows = clean.where(~((F.col("op") == "put") & F.col("payload").isNull()))
    if as_of is not None:
        rows = rows.where(F.col("seq") <= (as_of if isinstance(as_of, Column) else F.lit(as_of)))
    last = rows.groupBy("path").agg(F.max_by(F.struct("op", "payload", "seq"), F.col("seq")).alias("last"))
    return last.where(F.col("last.op") == "put").select("path", F.col("last.payload").alias("payload"), F.col("last.seq").alias("seq"))


def latest_entries(clean: DataFrame) -> DataFrame:
    """Per key its highest-``seq`` remaining row ``(path, seq, op, payload)``; deletes stay as tombstones."""
    rows = clean.where(~((F.col("op") == "put") & F.col("payload").isNull()))
    last = rows.groupBy("path").agg(F.max_by(F.struct("seq", "op", "payload"), F.col("seq")).alias("last"))
    return last.select("path", "last.seq", "last.op", "last.payload")


def change_feed(clean: DataFrame, carry: list[str] | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The events of :func:`change_kinds`, without the rows that change nothing."""
    return change_kinds(clean, carry, bucket_width).where(F.col("kind").isNotNull())


def change_kinds(clean: DataFrame, carry: list[str] | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per-key rows ``(path, seq, kind, value, *carry)`` in log order.

    A put with a payload gives 'created' when the key did not exist, else 'changed'; a
    delete of an existing key gives 'deleted' with a null value. Whether a key exists
    before a row depends only on the row before it: it exists after any put.
    """
    carry = carry or []
    scanned = sequence_scan(clean, ["path"], ["seq"], lags={"prev_op": Lag("op", 1)}, bucket_width=bucket_width)
    existed = F.coalesce(F.col("prev_op") == "put", F.lit(False))
    value = F.when(F.col("op") == "put", F.col("payload"))
    return scanned.select("path", "seq", event_kind(existed).alias("kind"), value.alias("value"), *carry)


def event_kind(existed: Column) -> Column:
    """What a row does to its key, given whether the key existed before; null if nothing."""
    return F.when((F.col("op") == "put") & F.col("payload").isNotNull(), F.when(existed, F.lit("changed")).otherwise(F.lit("created"))).when(
        (F.col("op") == "delete") & existed, F.lit("deleted")
    )


def with_versions(clean: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every row with the version it produces: 0 at creation, +1 per put, null for deletes.

    The version of a put is the number of puts since the last delete before it, so a
    count reset by deletes gives it directly.
    """
    is_put = F.col("op") == "put"
    scanned = sequence_scan(
        clean, ["path"], ["seq"],
        counts={"puts_since_delete": RunningCount(is_put.cast("int"), reset=F.col("op") == "delete")},
        bucket_width=bucket_width,
    )
    return scanned.withColumn("version", F.when(is_put, F.col("puts_since_delete")).cast("int")).drop("puts_since_delete")


def repeat_writes(clean: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Puts whose payload equals, byte for byte, the value the key held just before.

    The held value is set by the last delete or non-null put; null puts change nothing,
    so they are left out before taking the previous row.
    """
    setting = clean.where((F.col("op") == "delete") | F.col("payload").isNotNull())
    scanned = sequence_scan(
        setting, ["path"], ["seq"],
        lags={"prev_op": Lag("op", 1), "prev_payload": Lag("payload", 1)},
        bucket_width=bucket_width,
    )
    same = (F.col("op") == "put") & (F.col("prev_op") == "put") & (F.col("prev_payload") == F.col("payload"))
    return scanned.where(same).select("seq", "path", "payload")


def first_writers(clean: DataFrame) -> DataFrame:
    """Per key its earliest put: ``(path, seq, client_id, ts)``."""
    puts = clean.where(F.col("op") == "put")
    first = puts.groupBy("path").agg(F.min_by(F.struct("seq", "client_id", "ts"), F.col("seq")).alias("f"))
    return first.select("path", "f.seq", "f.client_id", "f.ts")


def hot_paths(clean: DataFrame) -> DataFrame:
    """Write load per key: changes, deletes, distinct writers, share of all changes, seq range."""
    per = clean.groupBy("path").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum((F.col("op") == "delete").cast("long")).alias("deletes"),
        F.countDistinct("client_id").alias("writers"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    total = clean.select(F.count(F.lit(1))).scalar()
    return per.select(
        "path", "changes", "deletes", "writers",
        (F.col("changes") / total).cast("double").alias("share"), "first_seq", "last_seq",
    )


def scope(clean: DataFrame, prefix: str) -> DataFrame:
    """Rows under ``prefix`` (the key itself or below it), with ``rel_path`` relative to it."""
    prefix = prefix.rstrip("/") or "/"
    rows = clean.where(within_scope(F.col("path"), prefix))
    return rows.withColumn("rel_path", relative_key(F.col("path"), prefix))


def key_parts(paths: DataFrame) -> DataFrame:
    """``(path, parent, name)`` for a one-column frame of keys."""
    parent, name = split_key(F.col("path"))
    return paths.select("path", parent.alias("parent"), name.alias("name"))


def list_children(state: DataFrame) -> DataFrame:
    """Per parent key the sorted names of its children (binary string order) and their count."""
    parts = key_parts(state.select("path"))
    grouped = parts.groupBy("parent").agg(F.array_sort(F.collect_list("name")).alias("children"))
    return grouped.withColumn("count", F.size("children").cast("int"))


def lookup(keys: DataFrame, state: DataFrame) -> DataFrame:
    """Snapshot values of ``keys`` (one ``path`` column): ``(path, present, payload, version)``."""
    found = state.select("path", "payload", "version", F.lit(True).alias("present"))
    out = keys.select("path").distinct().join(found, "path", "left")
    return out.select("path", F.coalesce(F.col("present"), F.lit(False)).alias("present"), "payload", "version")


def insert_if_absent(state: DataFrame, clean: DataFrame) -> DataFrame:
    """Seed the snapshot with keys the log creates that it lacks, at version 0.

    A new key takes the payload of its lowest-``seq`` put (null allowed); existing rows are
    untouched. ``inserted`` tells which rows are new.
    """
    firsts = clean.where(F.col("op") == "put").groupBy("path").agg(F.min_by("payload", F.col("seq")).alias("payload"))
    new = firsts.join(state.select("path"), "path", "left_anti")
    kept = state.select("path", "payload", "version", F.lit(False).alias("inserted"))
    added = new.select("path", "payload", F.lit(0).cast("int").alias("version"), F.lit(True).alias("inserted"))
    return kept.unionByName(added)


def state_drift(state: DataFrame, clean: DataFrame) -> DataFrame:
    """Keys where the snapshot and the log's latest state disagree.

    ``drift`` is 'missing_in_snapshot', 'missing_in_log' or 'value_differs' (null equals
    only null).
    """
    log = latest_state(clean).select("path", F.col("payload").alias("log_payload"), F.lit(True).alias("in_log"))
    snap = state.select("path", F.col("payload").alias("snapshot_payload"), F.lit(True).alias("in_snapshot"))
    both = log.join(snap, "path", "full")
    drift = (
        F.when(F.col("in_snapshot").isNull(), F.lit("missing_in_snapshot"))
        .when(F.col("in_log").isNull(), F.lit("missing_in_log"))
        .when(~F.col("log_payload").eqNullSafe(F.col("snapshot_payload")), F.lit("value_differs"))
    )
    out = both.withColumn("drift", drift).where(F.col("drift").isNotNull())
    return out.select("path", "drift", "log_payload", "snapshot_payload")


def rebuild_state(clean: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The key store the log implies: ``(path, payload, version, mtime)`` per existing key.

    A key's latest generation starts at its last delete. The version is the number of
    puts in that generation minus one, the payload the last non-null payload in it
    (null if none), ``mtime`` the ``ts`` of its last put. A key exists when its last row
    is a put. Generations are numbered by a delete count scan, then aggregated.
    """
    scanned = sequence_scan(
        clean, ["path"], ["seq"], counts={"generation": RunningCount((F.col("op") == "delete").cast("int"))},
        bucket_width=bucket_width,
    )
    put_at, delete_at = F.when(F.col("op") == "put", F.col("seq")), F.when(F.col("op") == "delete", F.col("seq"))
    gens = scanned.groupBy("path", "generation").agg(
        F.count(put_at).alias("puts"),
        F.max_by("payload", F.when(F.col("payload").isNotNull(), put_at)).alias("payload"),
        F.max_by("ts", put_at).alias("mtime"),
        F.max(put_at).alias("last_put"),
        F.max(delete_at).alias("last_delete"),
    )
    # Column by column, so that those a caller leaves out are never shuffled.
    with_puts = F.when(F.col("puts") > 0, F.col("generation"))
    latest = gens.groupBy("path").agg(*[F.max_by(c, with_puts).alias(c) for c in ("puts", "payload", "mtime", "last_put")], F.max("last_delete").alias("last_delete"))
    out = latest.where(F.col("last_put").isNotNull() & (F.col("last_delete").isNull() | (F.col("last_put") > F.col("last_delete"))))
    return out.select("path", "payload", (F.col("puts") - 1).cast("int").alias("version"), "mtime")


def rollback_writes(clean: DataFrame, as_of: int) -> DataFrame:
    """The writes that give every key its value at log position ``as_of`` back: ``(path, op, payload, expected_version)``.

    Keys whose value is the same now are left out; a key without a value counts like an
    absent one. ``op`` is 'delete' for keys that had no value, 'create' for keys that are
    absent now, else 'put'. ``expected_version`` is the version now, null for 'create'.
    """
    later = clean.where(F.col("seq") > as_of)
    old = rebuild_state(clean.where(F.col("seq") <= as_of)).select("path", F.col("payload").alias("old"), F.col("version").alias("old_version"))
    new = rebuild_state(later).select("path", F.col("payload").alias("new"), F.col("version").alias("new_version"))
    deleted = later.where(F.col("op") == "delete").select("path", F.lit(True).alias("deleted")).distinct()
    # Later puts go on from the old value and version, unless a later delete ended them.
    kept = F.col("deleted").isNull()
    now = F.coalesce("new", F.when(kept, F.col("old")))
    version = F.when(kept & F.col("old_version").isNotNull(), F.col("old_version") + F.coalesce(F.col("new_version") + 1, F.lit(0))).otherwise(F.col("new_version"))
    both = old.join(new, "path", "full").join(deleted, "path", "left").select("path", "old", now.alias("now"), version.alias("expected_version"))
    op = F.when(F.col("old").isNull(), "delete").when(F.col("expected_version").isNull(), "create").otherwise("put")
    return both.where(~F.col("old").eqNullSafe(F.col("now"))).select("path", op.alias("op"), F.col("old").alias("payload"), "expected_version")


def values_in_force(questions: DataFrame, clean: DataFrame, bucket_minutes: int = 60, whole_key_rows: int = WHOLE_KEY_ROWS) -> DataFrame:
    """The value that each key of ``questions(path, at, ...)`` had at the time ``at``.

    Of a key's rows with ``ts <= at``, the one with the highest ``seq`` decides; puts without a
    payload are ignored. Adds ``payload`` and ``change_seq``, the ``seq`` of the put; questions about
    keys without a value at that time are left out. The changes and questions of a key are put in
    order of time together. For a key with more than ``whole_key_rows`` of them, time is cut into
    buckets: changes and questions meet within one, and a bucket without an answer takes the last
    one of the buckets before it. A key that holds much of the log, or of the questions, is so
    spread over many tasks.
    """
    extra = [c for c in questions.columns if c not in ("path", "at")]
    row = F.struct("seq", "op", "payload").alias("row")
    changes = clean.where("op = 'delete' OR payload IS NOT NULL").select("path", F.col("ts").alias("at"), row)
    asked = F.struct(F.lit(True).alias("asks"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(extra)]).alias("asked")
    both = questions.dropna(subset=["path", "at"]).select("path", "at", asked).unionByName(changes, allowMissingColumns=True)
    # Small enough to send everywhere: at most one key for every ``whole_key_rows`` rows.
    large = F.broadcast(both.groupBy("path").count().where(F.col("count") > whole_key_rows).select("path", F.lit(True).alias("large")))
    bucket = F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at")) / bucket_minutes)
    lasts = both.join(large, "path").groupBy("path", bucket.alias("bucket")).agg(F.max("row").alias("row"))
    carried = lasts.select("path", "bucket", F.max("row").over(Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    within = Window.partitionBy("path", "bucket").orderBy("at", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.join(large, "path", "left").withColumn("bucket", F.when(F.col("large"), bucket)).drop("large")
    met = placed.withColumn("row", F.max("row").over(within)).where("asked IS NOT NULL").join(carried, ["path", "bucket"], "left")
    best = met.withColumn("row", F.greatest("row", "carried")).where("row.op = 'put'")
    return best.select("path", "at", *[F.col(f"asked.c{i}").alias(c) for i, c in enumerate(extra)], F.col("row.payload").alias("payload"), F.col("row.seq").alias("change_seq"))
