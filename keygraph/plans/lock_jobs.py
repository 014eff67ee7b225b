"""Jobs over lock queues (``lock_requests``) and stress-run task timings (``task_spans``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.operators import locks
from keygraph.plans.components import strong_components
from keygraph.session import cut_lineage, run_folder
from keygraph.sources.tables import read_table, write_table

# Leases of the semaphore ranked by the multi-lease queue report.
SEMAPHORE_LEASES = 3


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Lock requests, redelivered copies once."""
    return read_table(spark, root, "lock_requests").dropDuplicates()


def spans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_spans")


def lock_first_claim(spark: SparkSession, root: str) -> DataFrame:
    """For every lock resource, the request that wins a race to claim it: the earliest in sequence order."""
    return locks.first_claims(requests(spark, root))


def lock_hold_report(spark: SparkSession, root: str) -> DataFrame:
    """Per lock resource: entries, still-open entries, and mean and longest hold."""
    return locks.hold_report(requests(spark, root))


def lock_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of entries on one lock resource whose holding times overlap, which mutual exclusion forbids."""
    return locks.overlapping_holds(requests(spark, root))


def lock_excess_holders_job(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a lock had more than one holder, and how many at its peak."""
    return locks.excess_holders(requests(spark, root), leases=1)


def lock_queue_positions_leases(spark: SparkSession, root: str) -> DataFrame:
    """Lock requests ranked for a semaphore with several leases, each naming the entry it waits on."""
    ranked = locks.queue_positions(requests(spark, root), leases=SEMAPHORE_LEASES)
    return ranked.select("seq", "resource", "position", "is_head", "predecessor")


def queue_job(reqs: DataFrame, out: str) -> DataFrame:
    ranked = locks.queue_positions(reqs, leases=1)
    return write_table(ranked.select("seq", "resource", "client_id", "position", "is_head", "predecessor"), f"{out}/queue")


def lock_wait_report(spark: SparkSession, root: str) -> DataFrame:
    """Per lock resource, how long queued requests waited for the entry ahead of them."""
    return locks.wait_report(requests(spark, root))


def lock_queue_job(spark: SparkSession, root: str) -> DataFrame:
    """Every lock request ranked in its resource queue with its head mark, written to a fresh run folder."""
    return queue_job(requests(spark, root), run_folder(spark, "lock_queue"))


def deadlock_job(reqs: DataFrame, out: str) -> DataFrame:
    """Write the entries that block each other to ``out/blocked``; no deadlock gives no rows.

    Clients that wait for each other in a circle form a deadlock, named by its smallest
    client. Entries without a client or already released take no part.
    """
    waiting = cut_lineage(reqs.where("released_at is null and client_id is not null").select("seq", "resource", "client_id"))
    members = strong_components(locks.waits_between_clients(waiting)).select(F.col("id").alias("client_id"), F.col("component").alias("deadlock"))
    sizes = members.groupBy("deadlock").agg(F.count(F.lit(1)).alias("clients")).where("clients > 1")
    return write_table(locks.blocked_entries(waiting, cut_lineage(members.join(sizes, "deadlock"))), f"{out}/blocked")


def lock_deadlock_job(spark: SparkSession, root: str) -> DataFrame:
    """Clients still queued for locks that wait for each other in a circle, with the entries that block them."""
    return deadlock_job(requests(spark, root), run_folder(spark, "lock_deadlocks"))


def span_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Task spans from fastest to slowest, ties in task order."""
    valid, _ = locks.valid_spans(spans(spark, root))
    return locks.span_ranking(valid)


def run_makespan(spark: SparkSession, root: str) -> DataFrame:
    """Every stress run's wall time, from its first task start to its last task end."""
    valid, _ = locks.valid_spans(spans(spark, root))
    return locks.run_makespans(valid)


def worker_busy_time(spark: SparkSession, root: str) -> DataFrame:
    """Busy time and task count per worker thread and run."""
    valid, _ = locks.valid_spans(spans(spark, root))
    return locks.worker_busy_time(valid)


def stress_report_job(raw_spans: DataFrame, out: str) -> DataFrame:
    """Quarantine broken spans, write the per-span ranking and return the written per-run report."""
    valid, bad = locks.valid_spans(raw_spans, require_run=True)
    write_table(bad, f"{out}/quarantine")
    write_table(locks.span_ranking(valid), f"{out}/ranking")
    return write_table(locks.stress_report(valid), f"{out}/report")


def lock_stress_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per stress run: tasks, makespan and per-task times, after setting broken spans aside; written."""
    return stress_report_job(spans(spark, root), run_folder(spark, "lock_stress_report"))


# Reference SQL (DuckDB, tables as views under their names) for the queries above; the
# tests compare each query with it.

_REQUESTS = "req AS (SELECT DISTINCT * FROM lock_requests)"
_VALID_SPANS = "valid AS (SELECT *, end_ms - start_ms AS duration_ms FROM task_spans WHERE end_ms IS NOT NULL AND end_ms >= start_ms)"

FIRST_CLAIMS_SQL = f"""
WITH {_REQUESTS}
SELECT resource, seq, client_id, requested_at, count(*) OVER (PARTITION BY resource) AS requests FROM req
QUALIFY row_number() OVER (PARTITION BY resource ORDER BY seq) = 1"""

DEADLOCKS_SQL = """
WITH RECURSIVE open AS (SELECT DISTINCT seq, resource, client_id FROM lock_requests WHERE released_at IS NULL AND client_id IS NOT NULL),
waits AS (SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM open a JOIN open b
          ON a.resource = b.resource AND b.seq < a.seq AND a.client_id <> b.client_id),
reach(a, b) AS (SELECT a, b FROM waits UNION SELECT r.a, w.b FROM reach r JOIN waits w ON w.a = r.b),
mutual AS (SELECT r.a, r.b FROM reach r JOIN reach q ON q.a = r.b AND q.b = r.a),
dead AS (SELECT a AS client_id, min(b) AS deadlock, count(*) AS clients FROM mutual GROUP BY a HAVING count(*) > 1)
SELECT o.seq, o.resource, o.client_id, max(p.seq) AS blocked_by, d.deadlock, d.clients
FROM open o JOIN dead d ON d.client_id = o.client_id
JOIN open p ON p.resource = o.resource AND p.seq < o.seq AND p.client_id <> o.client_id
JOIN dead e ON e.client_id = p.client_id AND e.deadlock = d.deadlock
GROUP BY o.seq, o.resource, o.client_id, d.deadlock, d.clients"""

HOLD_REPORT_SQL = f"""
WITH {_REQUESTS},
h AS (SELECT *, epoch_us(released_at) - epoch_us(requested_at) AS hold_us FROM req)
SELECT resource, count(*) AS requests, count(*) FILTER (WHERE released_at IS NULL) AS open_entries,
       sum(hold_us)::DOUBLE / count(hold_us) / 1000.0 AS mean_hold_ms, max(hold_us) / 1000.0 AS max_hold_ms
FROM h GROUP BY resource"""

OVERLAPPING_HOLDS_SQL = f"""
WITH {_REQUESTS},
h AS (SELECT resource, seq, epoch_us(requested_at) AS s, epoch_us(released_at) AS e FROM req WHERE released_at IS NOT NULL)
SELECT a.resource, a.seq AS first_seq, b.seq AS second_seq, (least(a.e, b.e) - greatest(a.s, b.s)) / 1000.0 AS overlap_ms
FROM h a JOIN h b ON a.resource = b.resource AND a.seq < b.seq
WHERE least(a.e, b.e) > greatest(a.s, b.s)"""

QUEUE_SQL = f"""
WITH {_REQUESTS}
SELECT seq, resource, client_id, row_number() OVER w - 1 AS position, row_number() OVER w = 1 AS is_head,
       lag(seq) OVER w AS predecessor
FROM req WINDOW w AS (PARTITION BY resource ORDER BY seq)"""

SEMAPHORE_QUEUE_SQL = f"""
WITH {_REQUESTS}
SELECT seq, resource, row_number() OVER w - 1 AS position, row_number() OVER w - 1 < {SEMAPHORE_LEASES} AS is_head,
       lag(seq, {SEMAPHORE_LEASES}) OVER w AS predecessor
FROM req WINDOW w AS (PARTITION BY resource ORDER BY seq)"""

SPAN_RANKING_SQL = f"""
WITH {_VALID_SPANS}
SELECT span_id, worker, run, duration_ms, row_number() OVER (ORDER BY duration_ms, span_id) AS rank_no FROM valid"""

RUN_MAKESPAN_SQL = f"""
WITH {_VALID_SPANS}
SELECT run, max(end_ms) - min(start_ms) AS makespan_ms, count(*) AS spans FROM valid WHERE run IS NOT NULL GROUP BY run"""

WORKER_BUSY_SQL = f"""
WITH {_VALID_SPANS}
SELECT run, worker, count(*) AS tasks, sum(duration_ms) AS busy_ms, max(duration_ms) AS max_ms
FROM valid WHERE run IS NOT NULL GROUP BY run, worker"""

STRESS_REPORT_SQL = f"""
WITH {_VALID_SPANS}
SELECT run, CASE WHEN contains(run, '-') THEN regexp_extract(run, '^(.*)-', 1) ELSE run END AS lock_kind,
       count(*) AS tasks, max(end_ms) - min(start_ms) AS makespan_ms, avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM valid WHERE run IS NOT NULL GROUP BY run"""

WAIT_REPORT_SQL = f"""
WITH {_REQUESTS},
w AS (SELECT resource, seq, requested_at, lag(seq) OVER win AS predecessor, lag(released_at) OVER win AS ahead_released
      FROM req WINDOW win AS (PARTITION BY resource ORDER BY seq)),
x AS (SELECT *, CASE WHEN predecessor IS NULL THEN 0
                     WHEN ahead_released IS NOT NULL THEN greatest(epoch_us(ahead_released) - epoch_us(requested_at), 0) END AS wait_us FROM w)
SELECT resource, count(*) AS requests, count(*) FILTER (WHERE wait_us > 0) AS waiting,
       count(*) FILTER (WHERE predecessor IS NOT NULL AND wait_us IS NULL) AS unknown_waits,
       sum(wait_us) FILTER (WHERE predecessor IS NOT NULL)::DOUBLE
         / count(wait_us) FILTER (WHERE predecessor IS NOT NULL) / 1000.0 AS mean_wait_ms,
       max(wait_us) FILTER (WHERE predecessor IS NOT NULL) / 1000.0 AS max_wait_ms
FROM x GROUP BY resource"""
