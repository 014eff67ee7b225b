"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

Change logs and lock queues need per-key running state: the row just before, the number
of puts since the last delete, a 0-based queue position. A window partitioned by the key
alone sends every row of a hot key (one configuration path can hold a tenth of a log) to
one task. Here each key is cut into buckets of the first order column
(``floor(order / bucket_width)``):

1. a window over ``(key, bucket)`` computes the running state inside each bucket;
2. one summary row per ``(key, bucket)`` carries what a bucket hands on (its totals, the
   state after its last reset, its last ``k`` rows); a window over the summaries, which
   are few for every key, turns them into the state at each bucket's start;
3. that carry is joined back on ``(key, bucket)`` -- the partitioning the rows already
   have, so only the small summary side moves.

The result equals the plain per-key window but shuffles the rows once, spread over
``(key, bucket)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 18


@dataclass(frozen=True)
class RunningCount:
    """Exclusive running sum of ``value`` over earlier rows of the key.

    With ``reset``, a row where it is true sees the sum since the previous reset and then
    sets the sum back to 0 (its own value is not added).
    """

    value: Column
    reset: Column | None = None


@dataclass(frozen=True)
class Lag:
    """The value of column ``column`` on the row ``k`` places earlier in key order."""

    column: str
    k: int = 1


def sequence_scan(
    df: DataFrame,
    key: list[str],
    order: list[str],
    counts: dict[str, RunningCount] | None = None,
    lags: dict[str, Lag] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add running counts and lags computed in ``order`` within each ``key``.

    ``order[0]`` must be an integral column (a log sequence number); later order columns
    break ties. Rows of ``df`` are kept as they are, with one new column per entry of
    ``counts`` and ``lags``.
    """
    counts = counts or {}
    lags = lags or {}
    if bucket_width < 1:
        raise ValueError("bucket_width must be positive")
    kb = [*key, "_kg_b"]
    w = Window.partitionBy(*kb).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = df.withColumn("_kg_b", F.floor(F.col(order[0]) / F.lit(bucket_width)).cast("long"))
    x = x.withColumn("_kg_rn", F.row_number().over(w))

    summary_aggs: list[Column] = [F.max("_kg_rn").alias("_kg_n")]
    for name, rc in counts.items():
        reset = F.coalesce(rc.reset, F.lit(False)) if rc.reset is not None else F.lit(False)
        x = x.withColumn(f"_kg_{name}_r", reset.cast("long"))
        x = x.withColumn(f"_kg_{name}_v", F.when(reset, F.lit(0)).otherwise(F.coalesce(rc.value.cast("long"), F.lit(0))))
        x = x.withColumn(f"_kg_{name}_gi", F.sum(f"_kg_{name}_r").over(upto))
        wg = Window.partitionBy(*kb, f"_kg_{name}_gi").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        x = x.withColumn(f"_kg_{name}_si", F.sum(f"_kg_{name}_v").over(wg))
        x = x.withColumn(
            f"_kg_{name}_loc",
            F.when(F.col(f"_kg_{name}_r") == 1, F.coalesce(F.lag(f"_kg_{name}_si").over(w), F.lit(0)))
            .otherwise(F.col(f"_kg_{name}_si") - F.col(f"_kg_{name}_v")),
        )
        x = x.withColumn(f"_kg_{name}_ge", F.col(f"_kg_{name}_gi") - F.col(f"_kg_{name}_r"))
        summary_aggs += [
            F.max(f"_kg_{name}_r").alias(f"_kg_{name}_hr"),
            F.max_by(f"_kg_{name}_si", "_kg_rn").alias(f"_kg_{name}_tail"),
        ]

    depth = max((lag.k for lag in lags.values()), default=0)
    lag_cols = sorted({lag.column for lag in lags.values()})
    if depth:
        n_in_bucket = F.count(F.lit(1)).over(Window.partitionBy(*kb))
        x = x.withColumn("_kg_rd", n_in_bucket - F.col("_kg_rn") + 1)
        tail_row = F.struct(F.col("_kg_rn").alias("rn"), *[F.col(c).alias(c) for c in lag_cols])
        summary_aggs.append(F.array_sort(F.collect_list(F.when(F.col("_kg_rd") <= depth, tail_row))).alias("_kg_tail"))

    summary = x.groupBy(*kb).agg(*summary_aggs)
    ws = Window.partitionBy(*key).orderBy("_kg_b")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name in counts:
        summary = summary.withColumn(f"_kg_{name}_cum", F.coalesce(F.sum(f"_kg_{name}_tail").over(before), F.lit(0)))
        summary = summary.withColumn(
            f"_kg_{name}_at_reset",
            F.last(F.when(F.col(f"_kg_{name}_hr") == 1, F.col(f"_kg_{name}_cum")), ignorenulls=True).over(before),
        )
        summary = summary.withColumn(
            f"_kg_{name}_carry", F.col(f"_kg_{name}_cum") - F.coalesce(F.col(f"_kg_{name}_at_reset"), F.lit(0))
        )
        carry_cols.append(f"_kg_{name}_carry")
    if depth:
        earlier = [F.coalesce(F.lag("_kg_tail", i).over(ws), F.slice(F.col("_kg_tail"), 1, 0)) for i in range(depth, 0, -1)]
        joined = F.concat(*earlier)
        summary = summary.withColumn(
            "_kg_pre", F.slice(joined, F.greatest(F.size(joined) - depth + 1, F.lit(1)), depth)
        )
        carry_cols.append("_kg_pre")
    if carry_cols:
        x = x.join(summary.select(*kb, *carry_cols), kb, "inner")

    out = {}
    for name in counts:
        out[name] = F.col(f"_kg_{name}_loc") + F.when(F.col(f"_kg_{name}_ge") == 0, F.col(f"_kg_{name}_carry")).otherwise(F.lit(0))
    for name, lag in lags.items():
        inside = F.lag(lag.column, lag.k).over(w)
        from_before = F.try_element_at(F.col("_kg_pre"), (F.col("_kg_rn") - lag.k - 1).cast("int"))
        value_before = F.when(F.col("_kg_rn") <= lag.k, from_before.getField(lag.column))
        out[name] = F.when(F.col("_kg_rn") > lag.k, inside).otherwise(value_before)
    x = x.withColumns(out)
    return x.drop(*[c for c in x.columns if c.startswith("_kg_")])
