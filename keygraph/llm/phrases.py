"""Find phrases whose words belong together, by exact counts of all short word runs.

Word runs are counted by fingerprints. Prefix sums of a polynomial over word hashes give the
fingerprint of every run in a text at once. Tasks count their own runs first and pass on one
entry for each fingerprint: its count and a pointer to one occurrence. Entries are sorted,
so only their distances are stored. Only runs that are frequent over the whole corpus are
looked up in the text, at two of their occurrences. If those differ, two runs share a
fingerprint, and their occurrences are counted again by their words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keygraph.llm.heavy_keys import join_counted
from keygraph.llm.words import Words, mix, range_hashes, sliced_texts
from keygraph.session import cut_lineage

#: A task passes its counts on after about this many words.
HELD_WORDS = 1 << 20
#: Text bytes whose runs are counted together, on average.
BUCKET_BYTES = 1 << 21
#: Fingerprints are 64 bits wide; tests use fewer to make them collide.
FINGERPRINT_BITS = 64
#: A pointer is a word's place in its task's block of texts, then three bits for the length of the run.
LENGTH_BITS = 3

_PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BREAKS = _PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])

_ENTRIES = "bucket long, block long, prints binary, places binary, counts binary"
_FOUND = "block long, place long, print long, n long, text_key long, lang_key long, words long"


class Runs:
    """Fingerprint and first word of all runs of up to ``longest`` words that no piece end divides."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang_keys: np.ndarray, longest: int, bits: int):
        self.words = Words(data, offsets, lower=True, breaks=_BREAKS)
        hashes = self.words.hashes()
        rows = np.repeat(np.arange(len(offsets) - 1), self.words.counts)
        piece = np.cumsum(_PIECE_ENDS[data])[self.words.starts] + rows if len(rows) else rows
        salts = lang_keys.view(np.uint64)[rows]
        prints, starts, sizes = [], [], []
        for size in range(1, longest + 1):
            at = np.flatnonzero(piece[: max(len(piece) - size + 1, 0)] == piece[size - 1 :])
            prints.append(mix(range_hashes(hashes, at, at + size) + salts[at]) >> np.uint64(64 - bits))
            starts.append(at)
            sizes.append(np.full(len(at), size))
        self.prints, self.starts, self.sizes = np.concatenate(prints), np.concatenate(starts), np.concatenate(sizes)


def _pack(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, compressed: high bytes are mostly empty."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _rows(buckets, block: int, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int64()), pa.array([block] * len(buckets), pa.int64()), *[pa.array(c, pa.binary()) for c in columns]],
        names=["bucket", "block", "prints", "places", "counts"],
    )


def _count(batches, longest: int, bits: int, bucket_bits: int):
    """Counts of a task's runs as sorted entries, and for every block of texts a row that lists them."""
    block = TaskContext.get().partitionId() << 32
    prints, places, listed, held = [], [], [], 0

    def passed_on():
        found, place = np.concatenate(prints), np.concatenate(places)
        prints.clear()
        places.clear()
        order = np.argsort(found)
        found, place = found[order], place[order]
        del order
        # Compared, not subtracted: differences of all runs would take as much memory as the runs.
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        counts = np.diff(first.astype(np.uint32), append=np.uint32(len(found)))
        found, place = found[first], place[first]
        del first
        bucket = found >> np.uint64(bits - bucket_bits)
        edges = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1], append=~bucket[-1:]))
        spans = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
        yield _rows(
            bucket[edges[:-1]].astype(np.int64), block,
            [_pack(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in spans], [_pack(place[a:b]) for a, b in spans], [_pack(counts[a:b]) for a, b in spans],
        )

    for batch in batches:
        text_keys, lang_keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        for first, end, data, offsets in sliced_texts(batch.column(2)):
            runs = Runs(data, offsets, lang_keys[first:end], longest, bits)
            if len(runs.prints):
                prints.append(runs.prints)
                places.append(((runs.starts + held) << LENGTH_BITS | runs.sizes).astype(np.uint32))
                texts = np.stack([text_keys[first:end], lang_keys[first:end], runs.words.splits[:-1] + held, runs.words.counts])
                listed.append(texts[:, runs.words.counts > 0])
                held += int(runs.words.splits[-1])
            if held >= HELD_WORDS:
                yield from passed_on()
                yield _rows([-1 - block], block, [np.concatenate(listed, axis=1).astype(np.int64).tobytes()], [b""], [b""])
                listed, held, block = [], 0, block + 1
    if held:
        yield from passed_on()
        yield _rows([-1 - block], block, [np.concatenate(listed, axis=1).astype(np.int64).tobytes()], [b""], [b""])


def _found(**columns) -> pa.RecordBatch:
    n = len(columns["block"])
    names = [c.split()[0] for c in _FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[c], pa.int64()) if c in columns else pa.nulls(n, pa.int64()) for c in names], names=names)


def _merge(batches, min_count: int):
    """From entries sorted by bucket, the frequent fingerprints with two occurrences, and the listed texts."""
    now, held = None, []

    def frequent():
        prints, places, counts = (np.concatenate([h[i] for h in held]) for i in range(3))
        blocks = np.repeat([h[3] for h in held], [len(h[0]) for h in held])
        order = np.argsort(prints, kind="stable")
        ordered = prints[order]
        first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        last = np.append(first[1:], len(ordered)) - 1
        n = np.add.reduceat(counts[order].astype(np.int64), first)
        often = n >= min_count
        for at in (first[often], last[often & (last > first)]):
            picked = order[at]
            totals = n[np.searchsorted(first, at, "right") - 1]
            yield _found(block=blocks[picked], place=places[picked].astype(np.int64), print=ordered[at].view(np.int64), n=totals)

    for batch in batches:
        for bucket, block, prints, places, counts in zip(*[c.to_pylist() for c in batch.columns]):
            if bucket < 0:
                text_keys, lang_keys, first, words = np.frombuffer(prints, np.int64).reshape(4, -1)
                yield _found(block=np.full(len(first), block), place=first << LENGTH_BITS, text_key=text_keys, lang_key=lang_keys, words=words)
                continue
            if bucket != now and held:
                yield from frequent()
                held = []
            now = bucket
            held.append((np.cumsum(_unpack(prints, np.uint64), dtype=np.uint64), _unpack(places, np.uint32), _unpack(counts, np.uint32), block))
    if held:
        yield from frequent()


def _read_phrases(batches):
    """The words of marked runs, joined by one space; texts have one row each."""
    for batch in batches:
        marks = batch.column(2)
        for first, end, data, offsets in sliced_texts(batch.column(1)):
            words = Words(data, offsets, lower=True, breaks=_BREAKS)
            own = marks.slice(first, end - first)
            at, size, prints, n = (own.flatten().field(i) for i in range(4))
            rows = np.repeat(np.arange(end - first), own.value_lengths().to_numpy(zero_copy_only=False))
            text, opens, closes = words.data.tobytes(), words.starts.tolist(), words.ends.tolist()
            starts = (words.splits[rows] + at.to_numpy()).tolist()
            phrases = [b" ".join([text[opens[i] : closes[i]] for i in range(a, a + k)]) for a, k in zip(starts, size.to_pylist())]
            langs = batch.column(0).slice(first, end - first).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.binary()).cast(pa.string()), size, prints, n], names=["lang", "phrase", "size", "print", "n"])


def _spell_out(batches, longest: int, bits: int, wanted: np.ndarray):
    """The words of every run whose fingerprint is one of ``wanted``."""
    for batch in batches:
        lang_keys = batch.column(0).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in sliced_texts(batch.column(2)):
            runs = Runs(data, offsets, lang_keys[first:end], longest, bits)
            text, opens, closes = runs.words.data.tobytes(), runs.words.starts.tolist(), runs.words.ends.tolist()
            hits = np.flatnonzero(np.isin(runs.prints, wanted))
            starts, sizes = runs.starts[hits], runs.sizes[hits]
            phrases = [b" ".join([text[opens[i] : closes[i]] for i in range(a, a + k)]) for a, k in zip(starts.tolist(), sizes.tolist())]
            langs = batch.column(1).slice(first, end - first).take(pa.array(np.searchsorted(runs.words.splits, starts, "right") - 1))
            yield pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sizes)], names=["lang", "phrase", "size"])


def frequent_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", longest: int = 3, min_count: int = 10,
    bits: int = FINGERPRINT_BITS,
) -> tuple[DataFrame, DataFrame]:
    """All runs of up to ``longest`` words that occur at least ``min_count`` times in a language.

    Returns ``(lang, phrase, size, n)`` and the number of words of each language as ``(lang, words)``.
    Two runs with one fingerprint would go unnoticed only if both occurrences that are looked
    up belong to the same run.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    keyed = texts.select(F.xxhash64("id", "lang", "text").alias("text_key"), F.xxhash64("lang").alias("lang_key"), "lang", "text")
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(bits - 1, max(1, (size // BUCKET_BYTES).bit_length()))
    entries = keyed.select("text_key", "lang_key", "text").mapInArrow(partial(_count, longest=longest, bits=bits, bucket_bits=bucket_bits), _ENTRIES)
    found = cut_lineage(entries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partial(_merge, min_count=min_count), _FOUND))

    # Rows that list a text stand before the runs that start in it.
    so_far, word = Window.partitionBy("block").orderBy("place"), F.shiftright("place", LENGTH_BITS)
    placed = found.select(
        "print", "n", F.last("text_key", ignorenulls=True).over(so_far).alias("text_key"), F.col("place").bitwiseAND((1 << LENGTH_BITS) - 1).alias("size"),
        (word - F.last(F.when(F.col("text_key").isNotNull(), word), ignorenulls=True).over(so_far)).alias("at"),
    ).where("size > 0")
    marks = placed.groupBy("text_key").agg(F.collect_list(F.struct("at", "size", "print", "n")).alias("marks"))
    read = keyed.join(marks, "text_key").select("lang", "text", "marks").mapInArrow(_read_phrases, "lang string, phrase string, size long, print long, n long")
    seen = cut_lineage(read.groupBy("print").agg(F.min(F.struct("lang", "phrase", "size", "n")).alias("one"), F.max(F.struct("lang", "phrase", "size", "n")).alias("other")))
    sure = seen.where("one = other").select("one.*")

    unsure = [r["print"] for r in seen.where("one <> other").select("print").toLocalIterator()]
    for i in range(0, len(unsure), 1 << 16):
        wanted = np.array(unsure[i : i + (1 << 16)], np.int64).view(np.uint64)
        spelled = keyed.select("lang_key", "lang", "text").mapInArrow(partial(_spell_out, longest=longest, bits=bits, wanted=wanted), "lang string, phrase string, size long")
        counted = spelled.groupBy("lang", "phrase", "size").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
        sure = sure.unionByName(cut_lineage(counted))
    langs = keyed.select("lang", "lang_key").distinct()
    totals = found.where("lang_key IS NOT NULL").groupBy("lang_key").agg(F.sum("words").alias("words")).join(langs, "lang_key")
    return sure, cut_lineage(totals.select("lang", "words"))


def cohesion(whole: Column, first: Column, rest: Column) -> Column:
    """Millionths of ``whole * whole / (first * rest)``, rounded down; exact for counts below 10 ** 15."""
    a, b, c = (x.cast("decimal(15,0)") for x in (whole, first, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), b * c)


def _part(start: str, size: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), cast({start} AS int), cast({size} AS int)), ' ')")


def cohesive_phrases(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", longest: int = 3, min_count: int = 10,
    covered: int = 50, top: int = 2000, bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """The ``top`` most cohesive phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are split into pieces at punctuation and line ends, and pieces into words at spaces
    and tabs; A-Z count as a-z. A phrase has 2 to ``longest`` words and occurs ``a`` times, at least
    ``min_count``. It is cut in two where its score, see :func:`cohesion`, is lowest; of equal
    scores the first cut counts. ``l`` and ``r`` are the counts of both parts, ``n`` is the number of
    words of the language. A phrase goes if a longer one around it occurs at least
    ``covered`` % as often. Equal scores are ranked by ``a`` descending, then by phrase. Null
    texts are empty, a null language is ``und``, and repeated rows count each time. Ids only help to find texts again
    and may be null.
    """
    runs, totals = frequent_runs(docs, id_col, text_col, lang_col, longest, min_count, bits)
    all_runs = longest * (totals.agg(F.sum("words")).first()[0] or 0)
    counts = runs.select("lang", "phrase", "n")
    cuts = runs.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    halves = cuts.select("lang", "phrase", "a", "cut", _part("1", "cut").alias("first"), _part("cut + 1", "size - cut").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        halves = join_counted(halves, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part], name, all_runs)
    scored = halves.withColumn("score", cohesion(F.col("a"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")).select("lang", "phrase", "a", "at.l", "at.r", "at.score")

    longer = runs.where("size > 2").select("lang", "phrase", "size", "n", F.explode(F.expr("sequence(2, size - 1)")).alias("width"))
    longer = longer.select("lang", "phrase", "n", "width", F.explode(F.expr("sequence(1, size - width + 1)")).alias("start"))
    around = longer.groupBy("lang", _part("start", "width").alias("phrase")).agg(F.max("n").alias("most"))
    left = lowest.join(around.where("most IS NOT NULL"), ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = left.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
