"""Table access by name inside a folder of Parquet tables, and result writing."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` in ``root`` as a stream.

    The table is a Parquet file or a folder of them, and so is each later delivery: of
    ``root``, which may hold many tables, ``<name>.parquet`` and ``<name>-*.parquet`` are
    picked up. The schema is taken from the batch table once, because streaming file
    sources do not infer it.
    """
    root = root.rstrip("/")
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/{name}{{,-*}}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table as read back.

    The write fails if ``path`` already holds data: every run writes a fresh table, and a
    snapshot is replaced by pointing readers at the newer folder, so nothing a caller
    named is ever deleted.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table ``path`` and make it the one that readers get.

    The version is announced only after it is complete, so a failed run leaves the previous
    one in place. Older versions stay on disk for readers that still use them.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    write_table(df, f"{path}/versions/{version}")
    entry = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(f"{path}/published")
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`publish_table`."""
    version = spark.read.parquet(f"{path}/published").agg(F.max_by("version", "published_at")).first()[0]
    return spark.read.parquet(f"{path}/versions/{version}")


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether :func:`publish_table` has completed a version of the table ``path``."""
    try:
        return not spark.read.parquet(f"{path}/published").isEmpty()
    except AnalysisException:  # no such folder, or no complete file in it
        return False
