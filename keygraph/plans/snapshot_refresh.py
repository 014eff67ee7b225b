"""A key store snapshot that is kept up to date with log segments, late rows included.

What a key holds depends on its last delete, the puts after it and the last payload among
them. The snapshot keeps the position of that delete and of that payload with each key, so new
rows are merged with one stored row. Only a late row needs more: a late delete ends some of the
puts counted so far, and a late copy must not count again. The positions of all puts are
therefore stored as well, by ranges of the log, and a segment reads those from its own first
range on; no row of an earlier segment is read again. Both are tables to which every segment adds
rows for the keys that it touched; all other stored rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keygraph.operators.changelog import valid_changes
from keygraph.session import cut_lineage

#: Log positions that one summary covers; it lists the puts among them after the last delete.
RANGE = 1 << 12

_PUTS = "path string, range bigint, puts array<bigint>, revision int"
_SNAPSHOT = "path string, present boolean, payload string, version int, gone bigint, valued bigint, revision int"


def _merge(rows: DataFrame, *keys: str) -> DataFrame:
    """Merge summary rows: facts from before the last delete no longer matter."""
    merged = rows.groupBy(*keys).agg(F.max("gone").alias("gone"), F.array_distinct(F.flatten(F.collect_list("puts"))).alias("puts"), F.max("value").alias("value"))
    return merged.select(
        *keys, "gone", F.filter("puts", lambda seq: F.col("gone").isNull() | (seq > F.col("gone"))).alias("puts"),
        F.when(F.col("gone").isNull() | (F.col("value.seq") > F.col("gone")), F.col("value")).alias("value"),
    )


def _stored(spark: SparkSession, folder: str, schema: str, revision: int) -> DataFrame:
    """The stored rows of revisions before this one."""
    if revision == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).where(F.col("revision") < revision)


def _latest(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The newest stored row of each of the ``touched`` keys."""
    columns = [c for c in stored.columns if c != "path"]
    rows = stored.join(touched, "path", "left_semi").groupBy("path")
    return rows.agg(F.max_by(F.struct(*columns), "revision").alias("row")).select("path", "row.*")


def merge_segment(segment: DataFrame, folder: str, revision: int) -> DataFrame:
    """Merge the valid rows of a log segment into the snapshot in ``folder``.

    ``revision`` counts the segments from 0. Returns ``(path, was, before, present, now)`` for the
    touched keys: whether they were and are in the store, and their payload and version then and now.
    """
    spark = segment.sparkSession
    is_put = F.col("op") == "put"
    rows = segment.select(
        "path", F.floor(F.col("seq") / RANGE).alias("range"), F.when(~is_put, F.col("seq")).alias("gone"),
        F.when(is_put, F.array("seq")).otherwise(F.array().cast("array<bigint>")).alias("puts"),
        F.when(is_put & F.col("payload").isNotNull(), F.struct("seq", "payload")).alias("value"),
    )
    new = cut_lineage(_merge(rows, "path", "range"))

    touched = new.groupBy("path").agg(F.max("gone").alias("new_gone"), F.max("value").alias("new_value"))
    before = _latest(_stored(spark, f"{folder}/snapshot", _SNAPSHOT, revision), touched.select("path")).select(
        "path", F.col("present").alias("was"), F.struct("payload", "version").alias("before"), F.col("gone").alias("old_gone"),
        F.when(F.col("valued").isNotNull(), F.struct(F.col("valued").alias("seq"), "payload")).alias("old_value"),
    )
    keys = touched.join(before, "path", "left").select(
        "path", F.coalesce("was", F.lit(False)).alias("was"), "before", F.greatest("old_gone", "new_gone").alias("gone"),
        F.greatest("old_value", "new_value").alias("value"),
        # Whether the last delete is a new one: then only puts after it count, else new ones are added to those before.
        F.coalesce(F.col("new_gone") > F.col("old_gone"), F.col("new_gone").isNotNull()).alias("restarts"),
    )

    first = new.agg(F.min("range")).first()[0]
    known = _stored(spark, f"{folder}/puts", _PUTS, revision).where(F.col("range") >= first).select("path", "range", F.col("puts").alias("known"))
    puts = new.select("path", "range", "puts").unionByName(known, allowMissingColumns=True).groupBy("path", "range").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("puts", "known")]
    )
    counting = F.when(F.col("key.restarts"), F.array_union("puts", "known")).otherwise(F.array_except("puts", "known"))
    counted = puts.join(keys.select("path", F.struct(*keys.columns[1:]).alias("key")), "path").groupBy("path").agg(
        F.sum(F.size(F.filter(counting, lambda seq: F.col("key.gone").isNull() | (seq > F.col("key.gone"))))).alias("n"), F.any_value("key").alias("key")
    ).select("path", "n", "key.*")
    version = F.col("n") - 1 + F.when(F.col("restarts") | F.col("before").isNull(), 0).otherwise(F.col("before.version") + 1)
    value = F.when(F.col("gone").isNull() | (F.col("value.seq") > F.col("gone")), F.col("value"))
    merged = cut_lineage(counted.withColumns({"version": version.cast("int"), "value": value}).select(
        "path", "was", "before", (F.col("version") >= 0).alias("present"), F.struct("value.payload", "version").alias("now"), "gone", F.col("value.seq").alias("valued")
    ))
    stamp = F.lit(revision).alias("revision")
    new.where(F.size("puts") > 0).select("path", "range", "puts", stamp).write.mode("append").parquet(f"{folder}/puts")
    merged.select("path", "present", "now.*", "gone", "valued", stamp).write.mode("append").parquet(f"{folder}/snapshot")
    return merged.drop("gone", "valued")


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot as of the last segment: ``(path, payload, version)``."""
    rows = spark.read.schema(_SNAPSHOT).parquet(f"{folder}/snapshot")
    last = rows.groupBy("path").agg(F.max_by(F.struct("present", "payload", "version"), "revision").alias("row"))
    return last.where("row.present").select("path", "row.payload", "row.version")


def refresh_by_week(raw_changes: DataFrame, folder: str) -> DataFrame:
    """Merge the log into the snapshot in the new ``folder``, one week of ``ts`` after the other.

    ``(segment, created, removed, changed, keys)``: the Monday of each week with valid rows, how
    many keys it added, removed and changed, and how many the store held afterwards.
    """
    spark = raw_changes.sparkSession
    rows = valid_changes(raw_changes).select("path", "seq", "op", "payload", F.to_date(F.date_trunc("week", "ts")).alias("segment"))
    # Stored by week, so that a week reads its own rows only.
    weeks = Observation()
    rows.observe(weeks, F.sort_array(F.collect_set(F.struct("segment"))).alias("all")).write.partitionBy("segment").parquet(f"{folder}/log")
    log = spark.read.schema(rows.schema).parquet(f"{folder}/log")
    report, keys = [], 0
    for revision, (week,) in enumerate(weeks.get["all"]):
        compared = merge_segment(log.where(F.col("segment") == week), folder, revision)
        created, removed, changed = compared.select(
            *[F.count_if(F.expr(what)) for what in ("present AND NOT was", "was AND NOT present", "was AND present AND NOT before <=> now")]
        ).first()
        keys += created - removed
        report.append((week, created, removed, changed, keys))
    return spark.createDataFrame(report, "segment date, created long, removed long, changed long, keys long")
