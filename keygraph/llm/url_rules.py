"""Judge urls by a list of canonical url prefixes, each with a verdict.

A listed entry such as ``example.net/en/`` fits its host, all subdomains, and every path
that starts with its path. The entries an url could match are looked up in a blocked Bloom
filter first. Only possible hits go on to an exact hash join, which removes the filter's
false positives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest filter, in blocks of 512 bits (64 MB). A longer list makes it denser, which
#: sends more urls to the join and changes no verdict.
MAX_BLOCKS = 1 << 20
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column, blocks: int) -> list[Column]:
    """The block of a key, and its bit in each of the block's eight 64-bit words."""
    one, two = F.xxhash64(key), F.xxhash64(key, F.lit(1))
    return [F.pmod(one, F.lit(blocks)), *[F.shiftright(two, 6 * i).bitwiseAND(63) for i in range(8)]]


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A blocked filter with the single column of ``keys``: one row of eight words per block."""
    key = F.col(keys.columns[0])
    blocks = 1
    while blocks < MAX_BLOCKS and blocks * 32 < keys.count():
        blocks *= 2
    block, *bits = _bits(key, blocks)
    words = [F.expr(f"bit_or(shiftleft(1L, cast(b{i} as int)))").alias(f"w{i}") for i in range(8)]
    rows = keys.select(block.alias("block"), *[b.alias(f"b{i}") for i, b in enumerate(bits)]).groupBy("block").agg(*words)
    table = np.zeros((blocks, 8), np.int64)
    for row in rows.toLocalIterator():
        table[row[0]] = row[1:]
    return table.view(np.uint64)


def _possible(batches, filter_words):
    table = filter_words.value
    for batch in batches:
        keys, places = batch.column(3), batch.column(4)
        offsets = np.asarray(keys.offsets) - keys.offsets[0].as_py()
        flat = places.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 9)
        hit = np.ones(len(flat), bool)
        for i in range(8):
            hit &= (table[flat[:, 0], i] >> flat[:, i + 1].astype(np.uint64)) & np.uint64(1) == 1
        kept = np.concatenate([[0], np.cumsum(hit)])[offsets]
        hits = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), keys.flatten().filter(pa.array(hit)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], hits], names=["id", "host", "path", "hits"])


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` (host and path prefix, like ``example.net/en/``) and
    ``verdict``. The longest rule that fits decides. If a rule is listed with several
    verdicts, the last in alphabetical order holds. Where none fits, ``rule`` is null and
    the verdict is ``otherwise``. Urls that are null or lack ``://`` have an empty host and
    path and fit no rule. Rows that repeat are judged alike and all returned. Ids
    are whole numbers or null.
    """
    rules = rules.where("rule is not null and verdict is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    path_length = F.length("rule") - F.instr("rule", "/") + 1
    # As many numbers as there are different path lengths.
    lengths = [r[0] for r in rules.select(F.when(F.instr("rule", "/") > 0, path_length).otherwise(0)).distinct().toLocalIterator()]
    table = bloom_filter(rules.select("rule"))
    shared = pages.sparkSession.sparkContext.broadcast(table)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(cuts, lambda n: F.concat(host, F.col("path").substr(F.lit(1), n)))))
    parts = pages.select(F.col(id_col).cast("long").alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    probed = parts.withColumn("keys", F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(keys)).withColumn(
        "places", F.transform("keys", lambda k: F.array(*_bits(k, len(table))))
    ).mapInArrow(partial(_possible, filter_words=shared), "id long, host string, path string, hits array<string>")
    longest = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule"), F.col("rule"), F.col("verdict"))))
    hits = (
        probed.where(F.size("hits") > 0).select("id", "host", "path", F.posexplode("hits").alias("at", "rule"))
        .join(rules, "rule", "left").groupBy("id", "host", "path").agg(longest.alias("best"), F.count_if(F.col("at") == 0).cast("int").alias("n"))
        .select("id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"), F.explode(F.expr("array_repeat(0, n)")))
        .drop("col")
    )
    others = probed.where(F.size("hits") == 0).select("id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    return hits.unionAll(others).withColumnRenamed("id", id_col)
