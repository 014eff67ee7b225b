"""Lock queues and task spans: queue ranks, first claims, hold times, overlaps, makespans.

A lock request is ``(seq, resource, client_id, requested_at, released_at)``: entries for
one resource form a queue ordered by ``seq``. A task span is ``(span_id, worker, run,
start_ms, end_ms)`` from a stress run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keygraph.operators.sequence import DEFAULT_BUCKET_WIDTH, Lag, RunningCount, sequence_scan
from keygraph.session import cut_lineage


def queue_positions(
    requests: DataFrame, leases: int = 1, resource: str = "resource", order: list[str] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Rank each request in its resource's queue.

    ``position`` is the 0-based rank in ``order`` (default ``seq``); the first ``leases``
    entries hold the lock (``is_head``); every other entry names as ``predecessor`` the
    ``seq`` of the entry ``leases`` places ahead, the one it waits on.
    """
    if leases < 1:
        raise ValueError("leases must be at least 1")
    order = order or ["seq"]
    ranked = sequence_scan(
        requests, [resource], order,
        counts={"position": RunningCount(F.lit(1))},
        lags={"predecessor": Lag("seq", leases)},
        bucket_width=bucket_width,
    )
    return ranked.withColumn("is_head", F.col("position") < leases)


def wait_times(requests: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """How long each request of a sequential lock waits for the entry ahead of it.

    ``(resource, seq, predecessor, wait_us)``: a request at the head waits 0; any other
    waits from its ``requested_at`` until its predecessor's ``released_at`` (0 when that
    came first), and the wait is null when the predecessor was never seen released.
    """
    scanned = sequence_scan(
        requests.select("resource", "seq", "requested_at", "released_at"), ["resource"], ["seq"],
        lags={"predecessor": Lag("seq", 1), "ahead_released": Lag("released_at", 1)}, bucket_width=bucket_width,
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("ahead_released"))
    wait = F.when(F.col("predecessor").isNull(), F.lit(0).cast("long")).when(gap > 0, gap).when(gap <= 0, F.lit(0).cast("long"))
    return scanned.select("resource", "seq", "predecessor", wait.alias("wait_us"))


def wait_report(requests: DataFrame) -> DataFrame:
    """Per resource: requests, those that waited, waits of unknown length, mean and longest wait in ms.

    The mean and maximum cover the queued requests (not the head) whose wait is known.
    """
    w = wait_times(requests)
    queued = F.col("predecessor").isNotNull()
    known = F.when(queued, F.col("wait_us"))
    g = w.groupBy("resource").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("wait_us") > 0).cast("long")).alias("waiting"),
        F.sum((queued & F.col("wait_us").isNull()).cast("long")).alias("unknown_waits"),
        F.sum(known).alias("sum_us"),
        F.count(known).alias("n_us"),
        F.max(known).alias("max_us"),
    )
    return g.select(
        "resource", "requests", "waiting", "unknown_waits",
        (F.col("sum_us").cast("double") / F.col("n_us") / 1000.0).alias("mean_wait_ms"),
        (F.col("max_us").cast("double") / 1000.0).alias("max_wait_ms"),
    )


def first_claims(requests: DataFrame) -> DataFrame:
    """Per resource the earliest request, which wins a race to create the lock."""
    g = requests.groupBy("resource").agg(
        F.min_by(F.struct("seq", "client_id", "requested_at"), F.col("seq")).alias("f"),
        F.count(F.lit(1)).alias("requests"),
    )
    return g.select("resource", "f.seq", "f.client_id", "f.requested_at", "requests")


def hold_report(requests: DataFrame) -> DataFrame:
    """Per resource: entries, still-open entries, mean and longest hold in milliseconds.

    Holds are summed as whole microseconds, so the mean does not depend on the order in
    which partial sums meet.
    """
    held = requests.withColumn("hold_us", F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("released_at")))
    g = held.groupBy("resource").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("released_at").isNull().cast("long")).alias("open_entries"),
        F.sum("hold_us").alias("sum_us"),
        F.count("hold_us").alias("n_us"),
        F.max("hold_us").alias("max_us"),
    )
    return g.select(
        "resource", "requests", "open_entries",
        (F.col("sum_us").cast("double") / F.col("n_us") / 1000.0).alias("mean_hold_ms"),
        (F.col("max_us").cast("double") / 1000.0).alias("max_hold_ms"),
    )


def overlapping_holds(requests: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Pairs of entries on one resource whose half-open holding intervals share an instant.

    Time is cut into buckets of ``bucket_ms``, and again into buckets 4, 16, 64, ... times
    as wide. Every entry is listed at the one width that fits its own length, under the
    few buckets it covers there, and looked up in the bucket of every width where it
    starts. Of two overlapping entries, the one that starts later (ties by ``seq``) starts
    inside the other's interval, so the pair meets in exactly one bucket and needs no
    de-duplication. However long a hold is, it makes a few rows at most.
    """
    start = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("requested_at"))
    end = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("released_at"))
    # Bucket widths in microseconds, up to the first that spans every 64-bit time.
    widths = [bucket_ms * 1000]
    while widths[-1] < 1 << 60:
        widths.append(widths[-1] * 4)
    held = requests.where(F.col("released_at").isNotNull()).select(
        "resource", "seq", start.alias("s"), end.alias("e")
    ).where(F.col("e") > F.col("s"))
    all_widths = F.array(*[F.lit(w).cast("long") for w in widths])
    bucket = lambda t: F.floor(t / F.col("width"))
    fitting = F.element_at(F.filter(all_widths, lambda w: w >= F.col("e") - F.col("s")), 1)
    covering = held.withColumn("width", fitting).withColumn("bucket", F.explode(F.sequence(bucket(F.col("s")), bucket(F.col("e") - 1))))
    # Widths that no entry is listed at need no look-up; there are at most len(widths) of them.
    used = F.broadcast(held.select(fitting.alias("width")).distinct())
    starting = held.withColumn("width", F.explode(all_widths)).join(used, "width", "left_semi").withColumn("bucket", bucket(F.col("s")))
    a = covering.alias("a")
    b = starting.alias("b")
    earlier = (F.col("a.s") < F.col("b.s")) | ((F.col("a.s") == F.col("b.s")) & (F.col("a.seq") < F.col("b.seq")))
    pairs = a.join(
        b,
        (F.col("a.resource") == F.col("b.resource")) & (F.col("a.width") == F.col("b.width"))
        & (F.col("a.bucket") == F.col("b.bucket")) & earlier & (F.col("b.s") < F.col("a.e")),
    )
    shared = F.least(F.col("a.e"), F.col("b.e")) - F.col("b.s")
    return pairs.select(
        F.col("a.resource").alias("resource"),
        F.least(F.col("a.seq"), F.col("b.seq")).alias("first_seq"),
        F.greatest(F.col("a.seq"), F.col("b.seq")).alias("second_seq"),
        (shared.cast("double") / 1000.0).alias("overlap_ms"),
    )


def excess_holders(requests: DataFrame, leases: int = 1, bucket_minutes: int = 60) -> DataFrame:
    """Periods in which a resource has more than ``leases`` holders: ``(resource, from_at, to_at, peak)``.

    An entry holds from ``requested_at`` up to, but not including, ``released_at``; entries that
    were never released, or not after their request, don't count. Periods are as long as
    possible, also when the holders change, and ``peak`` is the largest number of holders at an
    instant. One sweep over starts and ends counts the holders. It runs in buckets of
    time that hand on their counts, so a busy resource is spread over many tasks.
    """
    held = requests.where("released_at > requested_at")
    ends = held.select("resource", F.explode(F.array(
        F.struct(F.col("requested_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("released_at").alias("at"), F.lit(-1).alias("step")),
    )).alias("e")).select("resource", "e.*")
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at"))
    turns = ends.groupBy("resource", "at").agg(F.sum("step").alias("step")).withColumn("us", since)
    width = bucket_minutes * 60_000_000
    counted = sequence_scan(turns, ["resource"], ["us"], counts={"before": RunningCount(F.col("step"))}, bucket_width=width)
    counted = counted.withColumn("holders", F.col("before") + F.col("step")).where((F.col("before") > leases) | (F.col("holders") > leases))
    opens = (F.col("before") <= leases).cast("int")
    numbered = sequence_scan(counted.withColumn("opens", opens), ["resource"], ["us"], counts={"earlier": RunningCount(F.col("opens"))}, bucket_width=width)
    periods = numbered.groupBy("resource", (F.col("earlier") + F.col("opens")).alias("period"))
    return periods.agg(F.min("at").alias("from_at"), F.max("at").alias("to_at"), F.max("holders").alias("peak")).drop("period")


def waits_between_clients(open_entries: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``(src, dst)``: clients and others they wait for, enough to reach everyone ahead of them.

    Every entry names the clients 1, 2, 4, 8, ... places ahead in its queue. Whoever is
    ahead can be reached over a few such steps, so a queue of n entries gives about
    n log n waits instead of one for each pair.
    """
    placed = sequence_scan(open_entries, ["resource"], ["seq"], counts={"position": RunningCount(F.lit(1))}, bucket_width=bucket_width)
    placed = cut_lineage(placed.select("resource", "client_id", "position"))
    steps = F.transform(F.sequence(F.lit(0), F.lit(62)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    asking = placed.select(
        "resource", F.col("client_id").alias("src"),
        F.explode(F.filter(steps, lambda s: s <= F.col("position"))).alias("step"), "position",
    ).select("resource", "src", (F.col("position") - F.col("step")).alias("position"))
    ahead = placed.select("resource", "position", F.col("client_id").alias("dst"))
    return asking.join(ahead, ["resource", "position"]).where("src <> dst").select("src", "dst").distinct()


def blocked_entries(open_entries: DataFrame, deadlocks: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Open entries behind another client of their own deadlock.

    ``deadlocks`` holds ``(client_id, deadlock, clients)``. ``blocked_by`` is the closest
    such entry ahead: the one before the run of entries of the same client.
    """
    group = ["resource", "deadlock"]
    mine = open_entries.select("seq", "resource", "client_id").join(deadlocks, "client_id")
    after = sequence_scan(mine, group, ["seq"], lags={"before": Lag("seq"), "client_before": Lag("client_id")}, bucket_width=bucket_width)
    starts = (~F.col("client_before").eqNullSafe(F.col("client_id"))).cast("int")
    runs = sequence_scan(after.withColumn("starts", starts), group, ["seq"], counts={"run": RunningCount(F.col("starts"))}, bucket_width=bucket_width)
    runs = cut_lineage(runs.withColumn("run", F.col("run") + F.col("starts")))
    ahead = runs.where("starts = 1 and before is not null").select(*group, "run", F.col("before").alias("blocked_by"))
    return runs.join(ahead, [*group, "run"]).select("seq", "resource", "client_id", "blocked_by", "deadlock", "clients")


def valid_spans(spans: DataFrame, require_run: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: a span is valid with an end not before its start (and a run)."""
    reason = F.when(F.col("end_ms").isNull(), F.lit("no_end")).when(F.col("end_ms") < F.col("start_ms"), F.lit("end_before_start"))
    if require_run:
        reason = reason.when(F.col("run").isNull(), F.lit("no_run"))
    tagged = spans.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))
    return valid, tagged.where(F.col("reason").isNotNull())


def global_rank(df: DataFrame, order: list[str], name: str = "rank_no", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed without a single-task sort.

    Rows are range-partitioned on ``order`` and sorted inside each partition, so partition
    ``p`` holds a contiguous run of the order. A row's rank is its place inside its
    partition plus the sizes of all earlier partitions, which come from a per-partition
    count of at most ``partitions`` rows. ``order`` must be a total order (end it with a
    unique column) so ties cannot make the result depend on the partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = laid.withColumn("_gr_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_gr_part", F.shiftright(F.col("_gr_id"), 33)).withColumn(
        "_gr_local", F.col("_gr_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    # Sizes and ranks must come from one layout: planned twice, adaptive execution may
    # coalesce the range partitions differently for the narrower and the wider branch.
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_gr_part").agg((F.max("_gr_local") + 1).alias("_gr_size"))
    offsets = sizes.withColumn(
        "_gr_offset",
        F.coalesce(F.sum("_gr_size").over(Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_gr_part", "_gr_offset")
    ranked = tagged.join(F.broadcast(offsets), "_gr_part")
    return ranked.withColumn(name, F.col("_gr_offset") + F.col("_gr_local") + 1).drop("_gr_id", "_gr_part", "_gr_local", "_gr_offset")


def span_ranking(valid: DataFrame) -> DataFrame:
    """Valid spans from fastest to slowest, ties by ``span_id``: ``rank_no`` from 1."""
    return global_rank(valid.select("span_id", "worker", "run", "duration_ms"), ["duration_ms", "span_id"])


def run_makespans(valid: DataFrame) -> DataFrame:
    """Per run: wall time from first start to last end, and the number of spans."""
    return valid.where(F.col("run").isNotNull()).groupBy("run").agg(
        (F.max("end_ms") - F.min("start_ms")).alias("makespan_ms"), F.count(F.lit(1)).alias("spans")
    )


def worker_busy_time(valid: DataFrame) -> DataFrame:
    """Per run and worker thread: tasks, summed busy time and the longest task."""
    return valid.where(F.col("run").isNotNull()).groupBy("run", "worker").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("duration_ms").alias("busy_ms"), F.max("duration_ms").alias("max_ms")
    )


def stress_report(valid: DataFrame) -> DataFrame:
    """Per run: lock kind (run text before its last '-'), tasks, makespan, mean and max task time."""
    kind = F.when(F.col("run").contains("-"), F.regexp_extract(F.col("run"), r"^(.*)-", 1)).otherwise(F.col("run"))
    return valid.groupBy("run").agg(
        F.count(F.lit(1)).alias("tasks"),
        (F.max("end_ms") - F.min("start_ms")).alias("makespan_ms"),
        F.avg("duration_ms").alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
    ).withColumn("lock_kind", kind).select("run", "lock_kind", "tasks", "makespan_ms", "mean_ms", "max_ms")
