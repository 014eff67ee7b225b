"""Jobs over the configuration store: ``config_changes`` (the change log as delivered),
``config_state`` (a snapshot of the key store) and ``config_updates`` (versioned write
requests).

The change log is delivered at least once and holds malformed rows; every job starts
from the clean log of :func:`keygraph.operators.changelog.clean_log`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.functions.keys import valid_key
from keygraph.operators import changelog as cl
from keygraph.operators.changelog import values_in_force
from keygraph.operators.subtrees import subtree_totals
from keygraph.operators.updates import apply_updates, judge_updates, outcomes_by_client, replay_updates
from keygraph.plans.snapshot_refresh import refresh_by_week
from keygraph.session import cut_lineage, run_folder, table_folder
from keygraph.sources.tables import publish_table, read_table, write_table

# Tenant subtree used by the scoped reports.
TENANT_PREFIX = "/tenants/t0000001"
# The key that every tenant depends on.
SHARED_KEY = "/shared/feature-flags"


def changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "config_changes")


def state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "config_state")


def updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "config_updates")


def clean(spark: SparkSession, root: str) -> DataFrame:
    return cl.valid_changes(changes(spark, root))


def config_log_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean log written beside its quarantine; deletes must carry no payload."""
    good, bad = cl.clean_log(changes(spark, root), strict_deletes=True)
    out = run_folder(spark, "config_log_clean")
    write_table(bad, f"{out}/quarantine")
    return write_table(good, f"{out}/clean").select("seq", "path", "op", "payload", "ts", "client_id")


def config_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per-key events of the configuration log: created, changed or deleted, with the new value."""
    return cl.change_feed(clean(spark, root), carry=["ts"])


def config_versions(spark: SparkSession, root: str) -> DataFrame:
    """The key version every write of the configuration log produces."""
    return cl.with_versions(clean(spark, root)).select("seq", "path", "op", "version")


def config_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every configuration key according to the log."""
    return cl.latest_state(clean(spark, root))


def latest_state_as_of(spark: SparkSession, root: str, as_of: int) -> DataFrame:
    return cl.latest_state(clean(spark, root), as_of=as_of)


def config_latest_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """State as of the middle of the log: halfway between its first and last position."""
    log = clean(spark, root)
    middle = log.select(((F.min("seq") + F.max("seq")) / 2).cast("long")).scalar()
    return cl.latest_state(log, as_of=middle)


def config_scope(spark: SparkSession, root: str) -> DataFrame:
    """The configuration log limited to one tenant's subtree, with keys relative to it."""
    return cl.scope(clean(spark, root), TENANT_PREFIX).select("seq", "rel_path", "op", "payload")


def config_split_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every configuration key split into its parent key and its last name."""
    log_keys = changes(spark, root).where(valid_key(F.col("path"))).select("path")
    keys = state(spark, root).select("path").unionByName(log_keys).distinct()
    return cl.key_parts(keys)


def config_list_children(spark: SparkSession, root: str) -> DataFrame:
    """For every parent key in the snapshot, its children's names in sorted order."""
    return cl.list_children(state(spark, root))


def config_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot value of every key that write requests name, null for keys it lacks."""
    return cl.lookup(updates(spark, root), state(spark, root))


def config_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot seeded with every key the log creates and the snapshot lacks."""
    return cl.insert_if_absent(state(spark, root), clean(spark, root))


def config_state_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every key where the store snapshot and the log's latest state disagree."""
    return cl.state_drift(state(spark, root), clean(spark, root))


def config_repeat_writes(spark: SparkSession, root: str) -> DataFrame:
    """Writes that set a key to the value it already holds; watchers are still notified."""
    return cl.repeat_writes(clean(spark, root))


def config_first_writer(spark: SparkSession, root: str) -> DataFrame:
    """The first writer of every configuration key: the earliest put in the log."""
    return cl.first_writers(clean(spark, root))


def config_hot_paths(spark: SparkSession, root: str) -> DataFrame:
    """Write load per configuration key: changes, deletes, distinct writers and share of all changes."""
    return cl.hot_paths(clean(spark, root))


def rebuild_state_job(raw_changes: DataFrame, out: str) -> DataFrame:
    """Write the key store the log implies to ``out/snapshot`` and the rejected rows to ``out/quarantine``.

    Both tables replace those of an earlier run to ``out`` once they are complete; read them
    with :func:`keygraph.sources.tables.read_published`.
    """
    good, bad = cl.clean_log(raw_changes)
    publish_table(bad, f"{out}/quarantine")
    return publish_table(cl.rebuild_state(good), f"{out}/snapshot")


def config_rebuild_state_job(spark: SparkSession, root: str) -> DataFrame:
    """The versioned key store rebuilt from the log alone; its snapshot table replaces that of the run before."""
    return rebuild_state_job(changes(spark, root), table_folder(spark, "config_rebuild_state", root))


def apply_updates_job(snapshot: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """Merge one batch of write requests into a new snapshot (update, delete, keep) and write the rejections."""
    new_state, rejected = apply_updates(snapshot, requests)
    write_table(rejected, f"{out}/rejected")
    return write_table(new_state, f"{out}/snapshot")


def config_apply_updates_job(spark: SparkSession, root: str) -> DataFrame:
    """One batch of versioned write requests applied to the snapshot, one winner per key, written with the rejections."""
    return apply_updates_job(state(spark, root), updates(spark, root), run_folder(spark, "config_apply_updates"))


def replay_updates_job(snapshot: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    return write_table(replay_updates(snapshot, requests), f"{out}/final_state")


def config_replay_updates_job(spark: SparkSession, root: str) -> DataFrame:
    """All versioned write requests replayed in order against the snapshot; the final state is written."""
    return replay_updates_job(state(spark, root), updates(spark, root), run_folder(spark, "config_replay_updates"))


def config_updates_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Write requests, applied writes and rejections by reason per client, to find writers that work from stale versions."""
    judged = judge_updates(state(spark, root), updates(spark, root))
    return outcomes_by_client(judged, read_table(spark, root, "config_update_writers"))


def config_rollback_job(spark: SparkSession, root: str) -> DataFrame:
    """The versioned writes that return the key store to the middle of the log, written as a plan."""
    log = cut_lineage(clean(spark, root))
    middle = log.select(F.expr("(min(seq) + max(seq)) div 2")).scalar()
    return write_table(cl.rollback_writes(log, middle), f"{run_folder(spark, 'config_rollback')}/writes")


def config_subtree_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys, stored bytes and changes below every parent key, to see which subtrees fill and load the store."""
    stored = state(spark, root).where(valid_key(F.col("path"))).select(
        "path", F.lit(1).cast("long").alias("keys"), F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long").alias("bytes"), F.lit(0).cast("long").alias("changes")
    )
    none = F.lit(0).cast("long")
    changed = clean(spark, root).select("path", none.alias("keys"), none.alias("bytes"), F.lit(1).cast("long").alias("changes"))
    return subtree_totals(stored.unionByName(changed), ["keys", "bytes", "changes"])


def lock_config_in_force_job(spark: SparkSession, root: str) -> DataFrame:
    """The configuration in force when each lock was requested: the shared flags and the values of the lock's tenant.

    Locks below ``/locks/<tenant>/`` depend on the keys below ``/tenants/<tenant>/``.
    """
    log = cut_lineage(clean(spark, root).select("path", "ts", "seq", "op", "payload"))
    requests = read_table(spark, root, "lock_requests").dropDuplicates().select(
        F.col("seq").alias("request_seq"), F.col("requested_at").alias("at"), F.regexp_extract("resource", "^/locks/([^/]+)/", 1).alias("tenant")
    )
    keys = log.select("path").distinct().withColumn("tenant", F.regexp_extract("path", "^/tenants/([^/]+)/", 1)).where("tenant <> ''")
    own = requests.join(keys, "tenant").select("path", "at", "request_seq")
    shared = requests.select(F.lit(SHARED_KEY).alias("path"), "at", "request_seq")
    return values_in_force(own.unionByName(shared), log).select("request_seq", "path", "payload", "change_seq")


def config_snapshot_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored snapshot brought up to date week by week; what each week's log segment changed."""
    return refresh_by_week(changes(spark, root), run_folder(spark, "config_snapshot_refresh"))


# Reference SQL (DuckDB, tables as views under their names) for the queries above; the
# tests compare each query with it.

_CLEAN = """clean AS (
  SELECT DISTINCT * FROM config_changes
  WHERE op IN ('put', 'delete') AND starts_with(path, '/') AND NOT contains(path, '//') AND NOT ends_with(path, '/'))"""
_SETTING = "setting AS (SELECT * FROM clean WHERE NOT (op = 'put' AND payload IS NULL))"
_LATEST = f"""{_SETTING},
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY seq DESC) AS r FROM setting),
latest AS (SELECT path, payload, seq FROM ranked WHERE r = 1 AND op = 'put')"""

CLEAN_LOG_SQL = """
SELECT DISTINCT seq, path, op, payload, ts, client_id FROM config_changes
WHERE op IN ('put', 'delete') AND starts_with(path, '/') AND NOT contains(path, '//') AND NOT ends_with(path, '/')
  AND NOT (op = 'delete' AND payload IS NOT NULL)"""

CHANGE_FEED_SQL = f"""
WITH {_CLEAN},
w AS (SELECT *, lag(op) OVER (PARTITION BY path ORDER BY seq) AS prev_op FROM clean),
k AS (
  SELECT path, seq,
         CASE WHEN op = 'put' AND payload IS NOT NULL THEN CASE WHEN prev_op = 'put' THEN 'changed' ELSE 'created' END
              WHEN op = 'delete' AND prev_op = 'put' THEN 'deleted' END AS kind,
         CASE WHEN op = 'put' THEN payload END AS value, ts
  FROM w)
SELECT * FROM k WHERE kind IS NOT NULL"""

VERSIONS_SQL = f"""
WITH {_CLEAN},
g AS (SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY path ORDER BY seq ROWS UNBOUNDED PRECEDING) AS generation FROM clean)
SELECT seq, path, op,
       CAST(CASE WHEN op = 'put' THEN sum(CASE WHEN op = 'put' THEN 1 ELSE 0 END)
            OVER (PARTITION BY path, generation ORDER BY seq ROWS UNBOUNDED PRECEDING) - 1 END AS INTEGER) AS version
FROM g"""

LATEST_STATE_SQL = f"WITH {_CLEAN}, {_LATEST} SELECT path, payload, seq FROM latest"

LATEST_STATE_AT_MIDDLE_SQL = f"""
WITH {_CLEAN},
middle AS (SELECT (min(seq) + max(seq)) // 2 AS as_of FROM clean),
setting AS (SELECT * FROM clean WHERE NOT (op = 'put' AND payload IS NULL) AND seq <= (SELECT as_of FROM middle)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY seq DESC) AS r FROM setting)
SELECT path, payload, seq FROM ranked WHERE r = 1 AND op = 'put'"""

TENANT_SCOPE_SQL = f"""
WITH {_CLEAN}
SELECT seq, CASE WHEN path = '{TENANT_PREFIX}' THEN '/' ELSE substr(path, {len(TENANT_PREFIX) + 1}) END AS rel_path, op, payload
FROM clean WHERE path = '{TENANT_PREFIX}' OR starts_with(path, '{TENANT_PREFIX}/')"""

_PARTS = """parts AS (
  SELECT path, string_split(path, '/')[-1] AS name,
         CASE WHEN strpos(path, '/') = 0 THEN '' ELSE left(path, length(path) - length(string_split(path, '/')[-1]) - 1) END AS before
  FROM keys)"""

KEY_PARTS_SQL = f"""
WITH keys AS (
  SELECT path FROM config_state
  UNION SELECT path FROM config_changes
  WHERE starts_with(path, '/') AND NOT contains(path, '//') AND NOT ends_with(path, '/')),
{_PARTS}
SELECT path, CASE WHEN before = '' THEN '/' ELSE before END AS parent, name FROM parts"""

CHILDREN_SQL = f"""
WITH keys AS (SELECT path FROM config_state), {_PARTS}
SELECT CASE WHEN before = '' THEN '/' ELSE before END AS parent, list_sort(list(name)) AS children,
       CAST(count(*) AS INTEGER) AS count
FROM parts GROUP BY 1"""

SNAPSHOT_LOOKUP_SQL = """
SELECT k.path, s.path IS NOT NULL AS present, s.payload, s.version
FROM (SELECT DISTINCT path FROM config_updates) k LEFT JOIN config_state s ON s.path = k.path"""

SEEDED_SNAPSHOT_SQL = f"""
WITH {_CLEAN},
firsts AS (SELECT path, payload FROM clean WHERE op = 'put'
           QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1)
SELECT path, payload, version, false AS inserted FROM config_state
UNION ALL
SELECT path, payload, 0, true FROM firsts WHERE path NOT IN (SELECT path FROM config_state)"""

DRIFT_SQL = f"""
WITH {_CLEAN}, {_LATEST},
both_sides AS (
  SELECT coalesce(l.path, s.path) AS path, l.path IS NOT NULL AS in_log, s.path IS NOT NULL AS in_snapshot,
         l.payload AS log_payload, s.payload AS snapshot_payload
  FROM latest l FULL OUTER JOIN config_state s ON s.path = l.path),
d AS (
  SELECT path, CASE WHEN NOT in_snapshot THEN 'missing_in_snapshot' WHEN NOT in_log THEN 'missing_in_log'
                    WHEN log_payload IS DISTINCT FROM snapshot_payload THEN 'value_differs' END AS drift,
         log_payload, snapshot_payload
  FROM both_sides)
SELECT * FROM d WHERE drift IS NOT NULL"""

REPEATED_VALUES_SQL = f"""
WITH {_CLEAN},
s AS (SELECT * FROM clean WHERE op = 'delete' OR payload IS NOT NULL),
w AS (SELECT *, lag(op) OVER (PARTITION BY path ORDER BY seq) AS prev_op,
             lag(payload) OVER (PARTITION BY path ORDER BY seq) AS prev_payload FROM s)
SELECT seq, path, payload FROM w WHERE op = 'put' AND prev_op = 'put' AND prev_payload = payload"""

FIRST_WRITERS_SQL = f"""
WITH {_CLEAN}
SELECT path, seq, client_id, ts FROM clean WHERE op = 'put'
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1"""

WRITE_LOAD_SQL = f"""
WITH {_CLEAN}
SELECT path, count(*) AS changes, count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(DISTINCT client_id) AS writers, count(*) / (SELECT count(*) FROM clean) AS share,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM clean GROUP BY path"""

IMPLIED_STORE_SQL = f"""
WITH {_CLEAN},
last_delete AS (SELECT path, max(seq) AS d FROM clean WHERE op = 'delete' GROUP BY path),
gen AS (
  SELECT c.* FROM clean c LEFT JOIN last_delete l ON l.path = c.path
  WHERE c.op = 'put' AND (l.d IS NULL OR c.seq > l.d)),
agg AS (
  SELECT path, count(*) AS puts, max(seq) AS last_put,
         max_by(payload, CASE WHEN payload IS NOT NULL THEN seq END) AS payload,
         max_by(ts, seq) AS mtime
  FROM gen GROUP BY path)
SELECT path, payload, CAST(puts - 1 AS INTEGER) AS version, mtime FROM agg"""

_STORE_AT = """
  SELECT path, CAST(count(*) - 1 AS INTEGER) AS version, max_by(payload, CASE WHEN payload IS NOT NULL THEN seq END) AS payload
  FROM (SELECT *, max(CASE WHEN op = 'delete' THEN seq END) OVER (PARTITION BY path) AS gone FROM clean WHERE {rows}) r
  WHERE op = 'put' AND (gone IS NULL OR seq > gone) GROUP BY path"""
ROLLBACK_SQL = f"""
WITH {_CLEAN},
middle AS (SELECT (min(seq) + max(seq)) // 2 AS as_of FROM clean),
old AS ({_STORE_AT.format(rows="seq <= (SELECT as_of FROM middle)")}),
now AS ({_STORE_AT.format(rows="true")})
SELECT coalesce(old.path, now.path) AS path,
       CASE WHEN old.payload IS NULL THEN 'delete' WHEN now.path IS NULL THEN 'create' ELSE 'put' END AS op,
       old.payload, now.version AS expected_version
FROM old FULL JOIN now ON old.path = now.path WHERE old.payload IS DISTINCT FROM now.payload"""

FIRST_AND_NEW_VALUES_SQL = """
WITH keys AS (SELECT DISTINCT path FROM config_updates)
SELECT k.path, 'first' AS origin, -1 AS seq, s.payload AS value FROM keys k LEFT JOIN config_state s ON s.path = k.path
WHERE s.path IS NULL OR s.payload IS NOT NULL
UNION ALL
SELECT path, 'change', seq, CASE WHEN op = 'put' THEN payload END FROM (SELECT DISTINCT * FROM config_changes)
WHERE path IN (SELECT path FROM keys) AND op IN ('put', 'delete') AND (op = 'delete' OR payload IS NOT NULL)"""

ONE_BATCH_MERGE_SQL = """
WITH u AS (SELECT DISTINCT * FROM config_updates WHERE op IN ('put', 'delete')),
m AS (SELECT u.* FROM u JOIN config_state s ON s.path = u.path
      WHERE u.expected_version = -1 OR u.expected_version = s.version
      QUALIFY row_number() OVER (PARTITION BY u.path ORDER BY u.seq) = 1)
SELECT s.path, CASE WHEN m.update_id IS NULL THEN s.payload ELSE m.payload END AS payload,
       CAST(CASE WHEN m.update_id IS NULL THEN s.version ELSE s.version + 1 END AS INTEGER) AS version, m.update_id
FROM config_state s LEFT JOIN m ON m.path = s.path
WHERE m.op IS NULL OR m.op = 'put'"""

WATCHED_KEY_EVENTS_SQL = """
SELECT DISTINCT seq, path, op, CASE WHEN op = 'put' THEN payload END AS value, ts FROM config_changes
WHERE path = '/shared/feature-flags' AND op IN ('put', 'delete') AND (op = 'delete' OR payload IS NOT NULL)"""

SCOPED_EVENTS_SQL = f"""
WITH {_CLEAN}
SELECT seq, CASE WHEN path = '{TENANT_PREFIX}' THEN '/' ELSE substr(path, {len(TENANT_PREFIX) + 1}) END AS rel_path, op,
       CASE WHEN op = 'put' THEN payload END AS value
FROM clean WHERE (path = '{TENANT_PREFIX}' OR starts_with(path, '{TENANT_PREFIX}/')) AND (op = 'delete' OR payload IS NOT NULL)"""

LISTED_KEYS_EVENTS_SQL = """
SELECT seq, path, op, CASE WHEN op = 'put' THEN payload END AS value
FROM (SELECT DISTINCT * FROM config_changes)
WHERE path IN (SELECT path FROM config_state) AND op IN ('put', 'delete') AND (op = 'delete' OR payload IS NOT NULL)"""

TOMBSTONE_STATE_SQL = f"""
WITH {_CLEAN}, {_SETTING}
SELECT path, seq, op, payload FROM setting QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1"""
