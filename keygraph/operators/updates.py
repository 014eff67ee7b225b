"""Versioned writes against a key-store snapshot.

A write request ``(update_id, path, op, payload, expected_version, seq)`` applies to an
existing key when ``expected_version`` equals the key's version or is -1 (any version).
An applied put sets the payload (null allowed) and adds 1 to the version; an applied
delete removes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keygraph.functions.keys import valid_op
from keygraph.operators.sequence import DEFAULT_BUCKET_WIDTH, RunningCount, sequence_scan
from keygraph.session import cut_lineage

_UPDATE_COLS = ["update_id", "path", "op", "payload", "expected_version", "seq"]


def split_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: exact repeats once; only ops exactly 'put'/'delete' are valid."""
    distinct = updates.dropDuplicates()
    ok = valid_op(F.col("op"))
    return distinct.where(ok), distinct.where(~ok)


def apply_updates(state: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of requests, one winner per key: ``(new_state, rejected)``.

    For each snapshot key, the matching request with the smallest ``seq`` wins. The new
    snapshot keeps untouched keys (``update_id`` null), updates put winners and drops
    delete winners. Every other request, including ones for absent keys and invalid ops,
    is rejected with a ``reason``.
    """
    valid, invalid = split_updates(updates)
    current = state.select("path", F.col("version").alias("current_version"))
    matching = valid.join(current, "path", "inner").where(
        (F.col("expected_version") == -1) | (F.col("expected_version") == F.col("current_version"))
    )
    winners = matching.groupBy("path").agg(
        F.min_by(F.struct("update_id", "op", "payload", "seq"), F.col("seq")).alias("w")
    ).select("path", "w.update_id", F.col("w.op").alias("w_op"), F.col("w.payload").alias("w_payload"))
    merged = state.join(winners, "path", "left").where(F.coalesce(F.col("w_op"), F.lit("put")) == "put")
    touched = F.col("update_id").isNotNull()
    new_state = merged.select(
        "path",
        F.when(touched, F.col("w_payload")).otherwise(F.col("payload")).alias("payload"),
        F.when(touched, F.col("version") + 1).otherwise(F.col("version")).cast("int").alias("version"),
        "update_id",
    )
    lost = valid.join(winners.select("update_id"), "update_id", "left_anti")
    lost = lost.join(state.select("path", F.lit(True).alias("known")), "path", "left").withColumn(
        "reason", F.when(F.col("known").isNull(), F.lit("absent_key")).otherwise(F.lit("version_mismatch_or_lost"))
    ).drop("known")
    rejected = lost.select(*_UPDATE_COLS, "reason").unionByName(invalid.select(*_UPDATE_COLS).withColumn("reason", F.lit("bad_op")))
    return new_state, rejected


def _next_at_level_above(explicit: DataFrame, bucket_width: int) -> DataFrame:
    """For every explicit request, the first later request of its key one level up.

    Returns ``(path, seq, nxt)``, ``nxt`` null when there is none. Rows are cut into
    ``(path, level, seq bucket)`` groups of at most ``bucket_width`` sequence numbers: a
    window inside each group finds the answer when it lies in the same bucket, and a
    window over one summary row per bucket gives the first candidate of any later bucket.
    A key or level holding a large share of the requests is thus spread over its buckets.
    """
    cands = explicit.select("path", "level", "seq", F.lit(False).alias("is_query"))
    queries = explicit.select("path", (F.col("level") + 1).alias("level"), "seq", F.lit(True).alias("is_query"))
    rows = cands.unionByName(queries).withColumn("bk", F.floor(F.col("seq") / F.lit(bucket_width)).cast("long"))
    cand_seq = F.when(~F.col("is_query"), F.col("seq"))
    later_in_bucket = Window.partitionBy("path", "level", "bk").orderBy(F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("next_in", F.min(cand_seq).over(later_in_bucket))
    firsts = rows.groupBy("path", "level", "bk").agg(F.min(cand_seq).alias("first_cand"))
    later_buckets = Window.partitionBy("path", "level").orderBy(F.col("bk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("next_out", F.min("first_cand").over(later_buckets)).select("path", "level", "bk", "next_out")
    q = rows.where("is_query").join(firsts, ["path", "level", "bk"], "left")
    return q.select("path", "seq", F.coalesce(F.col("next_in"), F.col("next_out")).alias("nxt"))


def _applied(live: DataFrame, bucket_width: int) -> DataFrame:
    """The rows of ``live(path, seq, op, payload, expected_version, v0)`` that apply in ``seq`` order.

    Deletes count like puts here, so the answer holds up to a key's first applied delete.
    """
    any_version = F.col("expected_version") == -1
    scanned = sequence_scan(
        live.select("path", "seq", "op", "payload", "expected_version", "v0"), ["path"], ["seq"],
        counts={"wildcards_before": RunningCount(any_version.cast("int"))}, bucket_width=bucket_width,
    )
    scanned = cut_lineage(scanned)
    level = F.col("expected_version") - F.col("v0") - F.col("wildcards_before")
    explicit = cut_lineage(
        scanned.where(~any_version).withColumn("level", level).where(F.col("level") >= 0).select("path", "seq", "op", "payload", "level")
    )

    jump = cut_lineage(_next_at_level_above(explicit, bucket_width))
    known = cut_lineage(explicit.where(F.col("level") == 0).groupBy("path").agg(F.min("seq").alias("seq")))
    chain = [known]
    while True:
        step = known.join(jump, ["path", "seq"]).where(F.col("nxt").isNotNull()).select("path", F.col("nxt").alias("seq"))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        chain.append(step)
        known = cut_lineage(known.unionByName(step))
        twice = jump.select("path", F.col("seq").alias("nxt"), F.col("nxt").alias("nxt2"))
        jump = cut_lineage(jump.join(twice, ["path", "nxt"], "left").select("path", "seq", F.col("nxt2").alias("nxt")))

    links = chain[0]
    for c in chain[1:]:
        links = links.unionByName(c)
    chained = explicit.join(links, ["path", "seq"], "left_semi").select("path", "seq", "op", "payload")
    return chained.unionByName(scanned.where(any_version).select("path", "seq", "op", "payload"))


def judge_updates(state: DataFrame, updates: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """What becomes of every request in ``seq`` order, ties by ``update_id``: ``(update_id, path, seq, outcome)``.

    ``outcome`` is 'applied' or why not: 'bad_op'; 'no_key' (the key is absent by then);
    'stale' or 'ahead' (the expected version is below or above the key's). Exact repeats
    count once. Rows need a path.
    """
    valid, invalid = split_updates(updates)
    placed = sequence_scan(
        valid.select("update_id", "path", "op", "payload", "expected_version", F.col("seq").alias("at")), ["path"], ["at", "update_id"],
        counts={"seq": RunningCount(F.lit(1))}, bucket_width=bucket_width,
    )
    placed = cut_lineage(placed.join(state.select("path", F.col("version").alias("v0")), "path", "left"))
    live = placed.where((F.col("expected_version") == -1) | (F.col("expected_version") >= F.col("v0"))).where("v0 is not null")
    applied = _applied(live, bucket_width).select("path", "seq", F.lit(True).alias("applied"))
    marked = placed.join(applied, ["path", "seq"], "left").withColumn("applied", F.coalesce("applied", F.lit(False)))
    run = sequence_scan(
        marked, ["path"], ["seq"], bucket_width=bucket_width,
        counts={
            "applied_before": RunningCount(F.col("applied").cast("int")),
            "deletes_before": RunningCount((F.col("applied") & (F.col("op") == "delete")).cast("int")),
        },
    )
    outcome = (
        F.when(F.col("v0").isNull() | (F.col("deletes_before") > 0), "no_key").when(F.col("applied"), "applied")
        .when(F.col("expected_version") < F.col("v0") + F.col("applied_before"), "stale").otherwise("ahead")
    )
    judged = run.select("update_id", "path", F.col("at").alias("seq"), outcome.alias("outcome"))
    return judged.unionByName(invalid.select("update_id", "path", "seq", F.lit("bad_op").alias("outcome")))


def outcomes_by_client(judged: DataFrame, writers: DataFrame) -> DataFrame:
    """Per client the requests, and how many had each outcome; requests without a writer share a null client."""
    named = judged.join(writers.select("update_id", "client_id").distinct(), "update_id", "left")
    return named.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("applied", "bad_op", "no_key", "stale", "ahead")],
    )


def replay_updates(state: DataFrame, updates: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Replay every request in ``seq`` order against the snapshot: final ``(path, payload, version, applied)``.

    Requests never create a key, so only snapshot keys are replayed, and keys without an
    applicable request keep their snapshot row with ``applied`` 0. The ordered replay is
    computed without sending a key's requests to one task:

    * a request expecting any version (-1) always applies while the key exists, so the
      number of them before a request is a running count;
    * an explicit request ``r`` applies exactly when the explicit requests applied before
      it number ``level(r) = expected_version - snapshot version - (any-version requests
      before r)``. The applied explicit requests are therefore the chain that starts at
      the first request of level 0 and moves each time to the first later request one
      level up;
    * each request's successor in that chain is found by a bucketed as-of lookup, and
      the chain is followed from its start by pointer doubling: round ``j`` knows the
      first ``2^j`` links and the ``2^j``-th successor of every request, so a chain of
      length ``m`` takes about ``log2(m)`` rounds of joins on request ids.

    A key ends absent when any applied request deletes it. Otherwise its version grows by
    the number of applied requests and its payload is that of the last applied put.
    """
    valid, _ = split_updates(updates)
    current = state.select("path", F.col("version").alias("v0"))
    # Versions only grow while a key exists, so a request expecting a version below the
    # snapshot's can never apply.
    live = valid.join(current, "path").where((F.col("expected_version") == -1) | (F.col("expected_version") >= F.col("v0")))
    applied = _applied(live, bucket_width)
    per_key = applied.groupBy("path").agg(
        F.count(F.lit(1)).alias("applied"),
        F.max((F.col("op") == "delete").cast("int")).alias("deleted"),
        F.max((F.col("op") == "put").cast("int")).alias("has_put"),
        F.max_by("payload", F.when(F.col("op") == "put", F.col("seq"))).alias("last_payload"),
    )
    out = state.join(per_key, "path", "left").where(F.coalesce(F.col("deleted"), F.lit(0)) == 0)
    return out.select(
        "path",
        F.when(F.col("has_put") == 1, F.col("last_payload")).otherwise(F.col("payload")).alias("payload"),
        (F.col("version") + F.coalesce(F.col("applied"), F.lit(0))).cast("int").alias("version"),
        F.coalesce(F.col("applied"), F.lit(0)).cast("long").alias("applied"),
    )
