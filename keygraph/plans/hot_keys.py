"""Splitting hot join keys: a hub vertex must not become one task.

Iterative plans lay their edges out once, hash-partitioned on the join key, so every
round shuffles only the small frontier. The price is that adaptive execution can no
longer split a skewed partition: the laid-out side is not a shuffle of that round. A
vertex with a third of all links would then be one task in every round.

:class:`HotKeys` finds the keys that hold more rows than one partition's fair share
and splits each one over several parts. Rows of a hot key on the large side take a
part number from a hash of another column (``tag``). The few rows of that key on the
small side are copied once per part (``replicate``), and the two sides join on
``(key, part)``. Every other key has the single part 0.

At most ``partitions`` keys can each hold more than ``total / partitions`` rows, so the
table of hot keys has at most that many rows. That bound is what makes broadcasting it
safe. The threshold never drops below ``spark.keygraph.hotKeyRows`` (default 65536),
so small inputs are not split for nothing.

Laid-out edges get one partition per ``spark.keygraph.layoutRowsPerPartition`` rows
(default 262,144): a hot key is then one that alone holds more than a partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keygraph.session import cut_lineage

PART = "_part"
WAYS = "_ways"
HOT_ROWS_CONF = "spark.keygraph.hotKeyRows"
DEFAULT_HOT_ROWS = 1 << 16
ROWS_PER_PARTITION_CONF = "spark.keygraph.layoutRowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 1 << 18


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Keys of one column that are split into ``_ways`` parts: ``table(key, _ways)``."""

    table: DataFrame
    key: str
    partitions: int
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str, partitions: int | None = None, total: int | None = None) -> HotKeys:
        """The hot keys of ``df[key]``, each with its number of parts (at most ``partitions``).

        ``total`` is the row count of ``df`` when the caller already has it.
        """
        n = partitions or shuffle_partitions(df)
        floor_rows = int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
        total = df.count() if total is None else total
        threshold = max(floor_rows, math.ceil(total / n), 1)
        ways = F.least(F.lit(n), F.ceil(F.col("_rows") / F.lit(threshold))).cast("int")
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        hot = counts.where(F.col("_rows") > threshold).select(key, ways.alias(WAYS))
        # At most n keys can pass the threshold, so the table is small by construction.
        rows = hot.collect()
        schema = hot.schema
        return cls(df.sparkSession.createDataFrame(rows, schema), key, n, len(rows))

    def tag(self, df: DataFrame, spread: Column) -> DataFrame:
        """Add ``_part``: for a hot key, ``spread`` hashed onto its parts; otherwise 0."""
        joined = df.join(F.broadcast(self.table), self.key, "left")
        part = F.when(F.col(WAYS).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(spread), F.col(WAYS)).cast("int"))
        return joined.withColumn(PART, part).drop(WAYS)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add ``_part``: one copy of each row per part of its key (a single 0 for cold keys)."""
        joined = df.join(F.broadcast(self.table), self.key, "left")
        parts = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(WAYS), F.lit(1)) - 1))
        return joined.select("*", parts.alias(PART)).drop(WAYS)


@dataclass(frozen=True)
class Layout:
    """Edges laid out for repeated joins on ``key``; ``hot`` is None when no key is hot."""

    edges: DataFrame
    key: str
    hot: HotKeys | None

    def join(self, frontier: DataFrame) -> DataFrame:
        """Inner join of the laid-out edges with ``frontier`` rows keyed by ``key``.

        Only the frontier moves: each of its rows is copied to the parts of its key when
        that key is hot, and shuffled to the partitions the edges already occupy. It is
        never broadcast: over many rounds, Spark's driver would have to collect it all.
        """
        if self.hot is None:
            return self.edges.join(frontier.hint("merge"), self.key)
        return self.edges.join(self.hot.replicate(frontier).hint("merge"), [self.key, PART]).drop(PART)


def layout_partitions(spark, rows: int) -> int:
    """Partitions for a laid-out table of ``rows`` rows: one per ``spark.keygraph.layoutRowsPerPartition``."""
    per = int(spark.conf.get(ROWS_PER_PARTITION_CONF, str(DEFAULT_ROWS_PER_PARTITION)))
    return max(1, math.ceil(rows / per))


def lay_out(edges: DataFrame, key: str, spread: str, partitions: int | None = None) -> Layout:
    """Hash-partition ``edges`` on ``(key, part)``, sort each partition, and checkpoint them.

    ``spread`` names the column that spreads a hot key's rows over its parts, usually the
    other endpoint. The number of partitions follows the size of the edges, not the
    session's shuffle width, because the layout fixes the width of every later join with
    it. The checkpoint keeps the layout, so later joins on ``(key, part)`` neither
    shuffle nor sort the edges again.
    """
    total = edges.count()
    n = partitions or layout_partitions(edges.sparkSession, total)
    floor_rows = int(edges.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
    # No key can pass a threshold of at least floor_rows when the table is not larger.
    hot = HotKeys.of(edges, key, n, total=total) if total > floor_rows else None
    if hot is None or hot.size == 0:
        laid = edges.repartition(n, key).sortWithinPartitions(key)
        return Layout(cut_lineage(laid, keep_layout=True), key, None)
    tagged = hot.tag(edges, F.col(spread)).repartition(n, key, PART).sortWithinPartitions(key, PART)
    return Layout(cut_lineage(tagged, keep_layout=True), key, hot)
