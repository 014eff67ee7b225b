"""Totals for every subtree of slash-separated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.session import cut_lineage


def subtree_totals(per_key: DataFrame, columns: list[str]) -> DataFrame:
    """Sums of ``columns`` over all keys below each parent: ``(parent, *columns)``.

    ``per_key`` has a ``path`` and the columns, summed here first, so a key may have many rows.
    Every parent of a key gets a row; a key is not its own parent. Totals move up one level
    at a time, from the longest keys: a parent receives one row for each of its
    children, summed before the shuffle, and never one for every key below it.
    """
    sums = [F.sum(c).alias(c) for c in columns]
    own = per_key.groupBy("path").agg(*sums).withColumn("depth", F.size(F.split("path", "/")) - 1)
    own = own.select("path", "depth", *columns)
    deepest = own.agg(F.max("depth")).first()[0] or 0
    below, levels = None, []
    for depth in range(deepest, 0, -1):
        here = own.where(F.col("depth") == depth).drop("depth")
        moving = here if below is None else here.unionByName(below)
        parent = F.when(F.lit(depth == 1), F.lit("/")).otherwise(F.regexp_replace("path", "/[^/]*$", ""))
        below = cut_lineage(moving.groupBy(parent.alias("path")).agg(*sums))
        levels.append(below)
    if not levels:
        return own.select(F.col("path").alias("parent"), *columns).limit(0)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.withColumnRenamed("path", "parent")
