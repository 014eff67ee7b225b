"""Draw documents that resemble a target set: importance resampling over hashed word runs.

Single words and word pairs are hashed into buckets. How much more common a bucket is in the
target than in the corpus is its gain, and the mean gain of a document's features is its
weight. Adding independent Gumbel noise to the weights and taking the highest scores draws
without replacement, with chances in proportion to the weights. Gains are one array of fixed
size, so tasks score whole batches by looking features up in it.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.llm.exact_ranks import exact_ranks
from keygraph.llm.range_crc import joined_crcs, range_crcs, with_byte
from keygraph.llm.words import Words, sliced_texts
from keygraph.session import cut_lineage

#: Hash buckets for features.
BUCKETS = 10_000
#: Only ASCII letters, digits and characters beyond ASCII belong to words.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts, the bucket of each, the words that start a pair, and the pairs' buckets."""
    words = Words(data, offsets, lower=True, breaks=_BREAKS)
    crcs = range_crcs(words.data, words.starts, words.ends)
    paired = np.ones(len(crcs), bool)
    paired[words.splits[1:][words.counts > 0] - 1] = False
    first = np.flatnonzero(paired)
    pairs = joined_crcs(with_byte(crcs[first], ord(" ")), crcs[first + 1], (words.ends - words.starts)[first + 1])
    return words, (crcs % BUCKETS).astype(np.int64), first, (pairs % BUCKETS).astype(np.int64)


def _count(batches):
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in sliced_texts(batch.column(0)):
            _, single, _, pairs = _features(data, offsets)
            total += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
    met = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(total[met])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, text_col: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(_count, "bucket int, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, smoothed by one."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(batches, gains: np.ndarray):
    for batch in batches:
        for first, end, data, offsets in sliced_texts(batch.column(1)):
            words, single, starts, pairs = _features(data, offsets)
            gain = gains[single]
            gain[starts] += gains[pairs]
            sums = np.diff(np.concatenate([[0], np.cumsum(gain)])[words.splits])
            n = words.counts + np.maximum(words.counts - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(words.counts.astype(np.int64)), pa.array(n.astype(np.int64)), pa.array(sums // np.maximum(n, 1))],
                names=["id", "n_words", "n_features", "weight"],
            )


def score_likeness(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    percent: int = 25, min_words: int = 20, seed: int = 7,
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the rows with at least ``min_words`` words, the ``percent`` % with the highest scores
    are drawn and ranked from 1; equal scores go by the smaller id. All other rows have a null
    rank. Null and empty texts have no features and weight 0. The noise depends only on the seed and the
    id, so a later run draws the same rows and rows that share an id get the same noise. A
    null id has the noise of an empty one and comes last among equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(partial(_weigh, gains=gains), f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    ranked = exact_ranks(able, total).withColumn("rank", F.when(F.col("rank") <= percent * total // 100, F.col("rank")))
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def draw_like(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`score_likeness` draws, all columns unchanged.

    Of rows that share an id, all stay if one is drawn.
    """
    drawn = score_likeness(docs, target, id_col, text_col, **settings).where("rank is not null").select(F.col(id_col).alias("__id")).distinct()
    return docs.join(drawn, docs[id_col].eqNullSafe(drawn["__id"]), "left_semi")
