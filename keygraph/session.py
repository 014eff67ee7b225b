"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative plans cut their lineage there every round, and jobs that are only given
    table folders write their outputs below it, so it must be a folder every executor
    can reach (HDFS, object store, shared mount).
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative plans need a shared folder to "
            "checkpoint into"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/keygraph-runs/{name}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, name: str, source: str) -> str:
    """The output folder of job ``name`` for the tables of folder ``source``: the same one in every run."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/keygraph-tables/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the cut frame.

    The frame is persisted first so the checkpoint write reads the cached blocks instead
    of recomputing the plan.

    With ``keep_layout`` the cut frame also remembers how its rows are partitioned and
    sorted, so a later join on the same keys moves only the other side. Adaptive
    execution hides the final partitioning of a plan from the checkpoint, so this frame
    is computed with it switched off; use it for plans whose partitioning is set
    explicitly (a ``repartition``) or follows from a join on the frame's keys.
    """
    checkpoint_root(df.sparkSession)
    if not keep_layout:
        return _persist_and_checkpoint(df)
    with _plain_plans(df.sparkSession):
        return _persist_and_checkpoint(df)


def next_round(state: DataFrame, going_on: Column, keep_layout: bool = True) -> tuple[DataFrame, int]:
    """Materialise the state of an iterative plan and count the rows that keep it going, in one job.

    By default the state keeps its partitioning and order, as in :func:`cut_lineage`, so a
    state that is partitioned by its key once is never shuffled again.

    The state is cached while it is written, because a cached frame knows its real size. Otherwise
    Spark multiplies the estimated sizes of joined frames, and as each round joins the state of
    the last one with itself, the digits of the estimate would double from round to round.
    """
    checkpoint_root(state.sparkSession)
    seen = Observation()
    counted = state.observe(seen, F.count(F.when(going_on, 1)).alias("n"))
    with _plain_plans(state.sparkSession) if keep_layout else nullcontext():
        cut = _persist_and_checkpoint(counted)
    return cut, seen.get["n"]


@contextmanager
def _plain_plans(spark: SparkSession):
    """Adaptive execution switched off, so that plans tell how their rows are partitioned."""
    before = spark.conf.get(_ADAPTIVE, None)
    spark.conf.set(_ADAPTIVE, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_ADAPTIVE)
        else:
            spark.conf.set(_ADAPTIVE, before)


_ADAPTIVE = "spark.sql.adaptive.enabled"


def _persist_and_checkpoint(df: DataFrame) -> DataFrame:
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cut = cached.checkpoint(eager=True)
    cached.unpersist()
    return cut
