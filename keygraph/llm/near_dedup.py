"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each permutation gives two signature values, the minimum and the maximum over a text's
shingles, so 128 values cost 64 hash evaluations. Bands of four values name the buckets
in which similar texts meet. Texts with equal shingle sets form one class beforehand and
are represented by their smallest id, so exact copies never fill a bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.llm.heavy_keys import join_counted
from keygraph.llm.linked import components, rough_groups
from keygraph.llm.sketches import SKETCH_SCHEMA, CellCounts, maybe_repeated, merged_sketch, sketch_bits
from keygraph.llm.word_encoder import gather
from keygraph.llm.words import Words, mix, range_hashes, sliced_texts
from keygraph.session import cut_lineage

PERMUTATIONS = 64
ROWS_PER_BAND = 4
#: Rounds in which every bucket compares its texts with one of them, before the rest is compared in full.
PIVOT_ROUNDS = 2
#: Shingles whose texts are compared at once with a stream of others, and how many others one task streams.
BLOCK_SHINGLES = 1 << 16
STREAMED_TEXTS = 20_000


def _shingle_sets(texts, size: int):
    """Yield ``(first row, sorted distinct shingle hashes of all rows, offsets)`` for slices of a column.

    A text of fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    for first, end, data, offsets in sliced_texts(texts):
        words = Words(data, offsets, lower=True)
        hashes, n = words.hashes(), words.counts
        at = np.arange(max(0, len(hashes) - size + 1))
        runs = range_hashes(hashes, at, at + size)
        short = np.flatnonzero((n > 0) & (n < size))
        whole = dict(zip(short.tolist(), range_hashes(hashes, words.splits[short], words.splits[short + 1])))
        sets = [
            np.unique(runs[words.splits[t] : words.splits[t + 1] - size + 1]) if n[t] >= size
            else np.array([whole[t]] if t in whole else [], np.uint64)
            for t in range(end - first)
        ]
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def min_max_bands(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of band keys for each non-empty set ``flat[offsets[i]:offsets[i + 1]]``."""
    starts = offsets[:-1]
    codes = np.random.default_rng(4).integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    short = (flat >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(starts), 2 * PERMUTATIONS), np.uint64)
    for i, code in enumerate(codes):
        order = short * code
        signature[:, 2 * i] = np.minimum.reduceat(order, starts)
        signature[:, 2 * i + 1] = np.maximum.reduceat(order, starts)
    bands = signature.reshape(len(starts), -1, ROWS_PER_BAND)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys.view(np.int64)


def _sketch(batches, size: int):
    for batch in batches:
        ids = batch.column(0)
        for first, flat, offsets in _shingle_sets(batch.column(1), size):
            n = np.diff(offsets)
            filled = np.flatnonzero(n)
            starts = offsets[:-1][filled]
            key, other, bands = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64), np.empty((0, 32), np.int64)
            if len(filled):
                bounds = np.append(starts, len(flat))
                key[filled] = range_hashes(flat, starts, starts + n[filled])
                other[filled] = np.add.reduceat(mix(flat), starts)
                bands = min_max_bands(flat, bounds)
            width = bands.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((n > 0) * width)]).astype(np.int32)), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(n)), pa.array(n), pa.array(key.view(np.int64)), pa.array(other.view(np.int64)), lists],
                names=["id", "n_shingles", "key", "other", "bands"],
            )


def _sets(batches, size: int):
    for batch in batches:
        ids = batch.column(0)
        for first, flat, offsets in _shingle_sets(batch.column(1), size):
            data = flat.tobytes()
            sets = [data[8 * a : 8 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([ids.slice(first, len(sets)), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _shingle_counts(batches, bits: int):
    counts = CellCounts(bits)
    for batch in batches:
        for value in batch.column(0):
            yield from counts.add(np.frombuffer(value.as_buffer(), np.uint64))
    yield from counts.rest()


def _shareable(batches, bits: int, repeated):
    """For each set its size and how many of its shingles may occur in another set."""
    for batch in batches:
        sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in batch.column(1)]
        n = [len(s) for s in sets]
        common = [int(np.count_nonzero(maybe_repeated(s, repeated.value, bits))) for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int32()), pa.array(common, pa.int32())], names=["rep", "n", "common"])


def _can_link(percent: int, one: str, other: str):
    """Whether two sets could be similar enough if they shared all shingles that occur elsewhere."""
    both = F.least(f"{one}.common", f"{other}.common")
    return both * 100 >= (F.col(f"{one}.n") + F.col(f"{other}.n") - both) * percent


def _confirmed(batches, percent: int):
    """Keep the pairs with ``100 * intersection >= percent * union``."""
    for batch in batches:
        a, b, left, right = (batch.column(i).to_pylist() for i in range(4))
        good = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            both = int(np.count_nonzero(y[at] == x))
            good.append(100 * both >= percent * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())}).filter(pa.array(good, pa.bool_()))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    joined = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
    )
    return joined.mapInArrow(partial(_confirmed, percent=percent), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked if the intersection of their sets of lower-cased word shingles is
    at least ``percent`` % of the union. ``component_id`` is the smallest id reachable over
    links. Links are searched in linear rounds: in every bucket one pivot is compared with
    all texts that are not yet in its component. Then the few texts that are still apart
    are compared with every text of their buckets, so no candidate is left out. Pairs are
    skipped only if they cannot be similar enough: a count-min sketch tells how many
    shingles of a text occur in no other. A pair at exactly 80 % shares no bucket in 5 of 10**8 cases.

    Texts that are null or without words have no shingles and link with nothing. Rows with
    a null id are their own component (null). An id that repeats with different texts is
    compared by the smallest of them. Ids are whole numbers.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = cut_lineage(
        source.mapInArrow(partial(_sketch, size=shingle_words), "id long, n_shingles long, key long, other long, bands array<long>")
    )
    classes = (
        sketched.where("n_shingles > 0 and id is not null").groupBy("key", "other", "n_shingles")
        .agg(F.min("id").alias("rep"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies"))
    )
    # Sets of up to four shingles are similar only if they are equal.
    entries = classes.where(F.col("n_shingles") * (100 - percent) >= percent).select("rep", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    entries = cut_lineage(entries.join(shared, "bucket"))
    sets = cut_lineage(
        source.join(entries.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
        .groupBy("id").agg(F.min("text").alias("text"))
        .mapInArrow(partial(_sets, size=shingle_words), "id long, shingles binary")
    )
    bits = sketch_bits(sets.agg(F.sum(F.octet_length("shingles") * 2)).first()[0])
    repeated = merged_sketch(sets.select("shingles").mapInArrow(partial(_shingle_counts, bits=bits), SKETCH_SCHEMA), bits)
    sizes = sets.mapInArrow(partial(_shareable, bits=bits, repeated=repeated), "rep long, n int, common int")
    able = sizes.where(F.col("common") * 100 >= F.col("n") * percent)
    links = _search(cut_lineage(entries.join(able, "rep").select("bucket", F.struct("rep", "n", "common").alias("text"))), sets, percent)
    labels = cut_lineage(
        classes.select("key", "other", "n_shingles", "rep", "copies").join(links.withColumnRenamed("id", "rep"), "rep", "left")
        .select("key", "other", "n_shingles", "copies", F.coalesce("component_id", "rep").alias("component_id"))
    )
    # Rows of often repeated texts get their component where they are, and rows of no class are not looked up.
    classed = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    total = labels.agg(F.sum("copies")).first()[0] or 0
    found = join_counted(sketched.drop("bands").where(classed), labels, ["key", "other", "n_shingles"], "copies", total)
    alone = sketched.where(~classed).select("id", "n_shingles", F.col("id").alias("component_id"))
    answered = found.select("id", "n_shingles", "component_id").union(alone)
    return answered.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _search(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components ``(id, component_id)`` of the texts that meet in buckets: ``entries(bucket, text)``."""
    labelled, links = entries.select("bucket", "text", F.col("text.rep").alias("label")), None
    for turn in range(PIVOT_ROUNDS):
        pairs = _with_pivots(labelled, turn, percent)
        # One pivot for each text and round keeps the sets that move in proportion to the texts.
        pairs = pairs.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(turn)) if turn else F.col("b")).alias("b"))
        good = cut_lineage(_confirm(pairs, sets, percent))
        links = good if links is None else links.union(good)
        # Labels only save comparisons here, so they need not be final before the last links are in.
        labelled = entries.join(rough_groups(links), F.col("text.rep") == F.col("id"), "left").select(
            "bucket", "text", F.coalesce("group", "text.rep").alias("label")
        )
    return components(links.union(_compare_rest(labelled, sets, percent)))


def _with_pivots(labelled: DataFrame, turn: int, percent: int) -> DataFrame:
    """One text of each bucket with all texts there that are not in its component yet."""
    order = F.xxhash64("text.rep", F.lit(turn)) if turn else F.col("text.rep")
    pivots = labelled.groupBy("bucket").agg(
        F.min_by(F.struct("text", "label"), order).alias("pivot"), F.min("label").alias("low"), F.max("label").alias("high")
    ).where("low < high").select("bucket", F.col("pivot.text").alias("pivot"), F.col("pivot.label").alias("pivot_label"))
    apart = (F.col("label") != F.col("pivot_label")) & _can_link(percent, "text", "pivot")
    return labelled.join(pivots, "bucket").where(apart).select(F.col("text.rep").alias("a"), F.col("pivot.rep").alias("b"))


def _compare_rest(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a bucket but no component, without listing their pairs.

    The largest component of a bucket is not compared with itself: only the others' texts
    meet all texts of the bucket. They do so in blocks of about ``BLOCK_SHINGLES``, past which
    the sets of the bucket's texts are streamed. Texts that meet the same component share
    blocks, and components that few texts meet share a block too.
    """
    labelled = labelled.select("bucket", F.col("text.rep").alias("id"), F.col("text.n").alias("n"), "label")
    sizes = labelled.groupBy("bucket", "label").count()
    main = sizes.groupBy("bucket").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
    rest = cut_lineage(labelled.join(main.where("labels > 1"), "bucket").where("label <> main"))
    homes = cut_lineage(rest.groupBy("id", "n", "label").agg(F.min("main").alias("home")))
    blocks = (homes.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1
    shares = homes.groupBy("home").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("share"))
    own = F.xxhash64("home", F.pmod(F.xxhash64("id"), "share"))
    block = F.when(F.col("share") > 1, own).otherwise(F.pmod(F.xxhash64("home"), F.lit(blocks)))
    asking = homes.join(shares, "home").select("id", "label", block.alias("block"))
    met = rest.select("bucket", "id").join(asking.select("id", "block"), "id").select("bucket", "block").distinct()
    met = cut_lineage(met.join(labelled, "bucket").select("block", "id", "label").distinct())
    parts = met.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / STREAMED_TEXTS).cast("int").alias("parts"))
    placed = lambda rows, kind, part: rows.join(parts, "block").select("block", part.alias("part"), F.lit(kind).alias("kind"), "id", "label")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    both = placed(asking, 0, every_part).union(placed(met, 1, F.pmod(F.hash("id"), "parts")))
    return (
        both.join(sets, "id").select("block", "part", "kind", "id", "label", "shingles")
        .repartition("block", "part").sortWithinPartitions("block", "part", "kind")
        .mapInArrow(partial(_compare_blocks, percent=percent), "a long, b long")
    )


class _Block:
    """Some shingle sets, ready to be compared with one set after another."""

    def __init__(self):
        self.ids, self.labels, self.sets, self.linked = [], [], [], set()

    def close(self) -> None:
        self.sizes = np.array([len(s) for s in self.sets])
        shingles, owners = np.concatenate(self.sets), np.repeat(np.arange(len(self.sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners, self.sets = shingles[order], owners[order], None

    def links(self, text: int, label: int, shingles: np.ndarray, percent: int):
        """Links to the sets of other components, one for each pair of a set and a component."""
        first, last = np.searchsorted(self.shingles, shingles, "left"), np.searchsorted(self.shingles, shingles, "right")
        both = np.bincount(gather(self.owners, first, last - first), minlength=len(self.ids))
        for i in np.flatnonzero(100 * both >= percent * (self.sizes + len(shingles) - both)).tolist():
            if self.labels[i] != label and (i, label) not in self.linked:
                self.linked.add((i, label))
                yield self.ids[i], text


def _compare_blocks(batches, percent: int):
    now, block = None, None
    for batch in batches:
        links = []
        names = zip(*(batch.column(i).to_pylist() for i in range(5)))
        for (key, part, kind, text, label), value in zip(names, batch.column(5)):
            if (key, part) != now:
                now, block = (key, part), _Block()
            shingles = np.frombuffer(value.as_buffer(), np.uint64)
            if kind == 0:
                block.ids.append(text)
                block.labels.append(label)
                block.sets.append(shingles.copy())
                continue
            if block.sets is not None:
                block.close()
            links += block.links(text, label, shingles, percent)
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged: the smallest id of each component."""
    kept = near_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__id"]), "left_semi")
