"""Find benchmark passages in documents, also where single words were replaced.

Spaced seeds compare a few words of a short stretch and ignore the others. Documents and
benchmark items are hashed at every position under each seed. Whichever fifth of the words is
replaced, one of the seeds still fits somewhere, so no overlap is missed. Short items have
seeds of their own, which documents are hashed under only if there are such items.
Around each hit, document and item are laid side by side, and the overlap is confirmed word
by word. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions that are compared; the words at a dot may differ. By the fewest words of an item, up to the next number.
SEEDS = {
    1: ("#",),
    2: ("##",),
    3: ("###",),
    4: ("####",),
    5: ("####", "###.#", "##.##", "#.###"),
    10: ("#####", "###.##", "##.#..##"),
    12: ("##.#..###", "###.#.##", "##...#.###"),
}
#: The item hashes are broadcast up to this many rows; beyond, Spark joins by shuffling.
BROADCAST_ROWS = 2_000_000


def passage_words(text: Column) -> Column:
    """Small letters and digits in words, without punctuation; null and empty texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")


def _placed(table: DataFrame, lengths: list[int], at: str) -> DataFrame:
    """Hash ``table(id, words)`` at every position that a seed fits: ``(id, position, seed hash)``.

    ``lengths`` are the keys of ``SEEDS`` to use. If the table has a column ``length``, each
    row has only the seeds of its own.
    """
    def hashed(length: int, number: int, seed: str) -> Column:
        picked = [F.get("words", F.col(at) + i) for i, mark in enumerate(seed) if mark == "#"]
        fits = F.col(at) + len(seed) <= F.size("words")
        return F.when(fits & (F.col("length") == length) if own else fits, F.xxhash64(F.lit(length), F.lit(number), *picked))

    name, own = table.columns[0], "length" in table.columns
    places = table.select("*", F.posexplode("words").alias(at, "word"))
    hashes = F.array(*[hashed(length, n, seed) for length in lengths for n, seed in enumerate(SEEDS[length])]).cast("array<bigint>")
    return places.select(name, at, F.explode(hashes).alias("hash")).where("hash is not null")


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    window: int = 15, percent: int = 80,
) -> DataFrame:
    """One row per document and benchmark item that overlap: id, item id, ``overlap_words``.

    They overlap if, laid side by side, at least ``percent`` % of some ``window`` words in a
    row are equal; for shorter items all their words form the window. ``overlap_words`` is
    the number of equal words over the whole item. Below 80 %, some
    overlaps may be missed. Null ids and texts match nothing; rows that repeat an id give one result.
    """
    items = benchmark.select(F.col(item_col).alias("item"), passage_words(F.col(text_col)).alias("words")).where("item is not null")
    words = F.least(F.lit(window), F.size("words"))
    sized_items = items.withColumn("length", F.greatest(*[F.when(words >= length, length) for length in SEEDS])).where("length is not null")
    lengths = sorted(r["length"] for r in sized_items.select("length").distinct().collect())
    keys = _placed(sized_items, lengths, "item_at")
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    texts = docs.select(F.col(id_col).alias("id"), passage_words(F.col(text_col)).alias("words")).where("id is not null")
    hits = _placed(texts, lengths, "at").join(keys, "hash").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    side = hits.join(items.withColumnRenamed("words", "item_words"), "item").join(texts, "id")
    equal = F.transform("item_words", lambda w, i: (F.when(i + F.col("shift") >= 0, F.get("words", i + F.col("shift"))).eqNullSafe(w)).cast("int"))
    sized = side.select("id", "item", equal.alias("equal")).withColumn("n", F.least(F.lit(window), F.size("equal")))
    in_window = lambda start: F.aggregate(F.slice("equal", start, F.col("n")), F.lit(0), lambda a, b: a + b)
    close = F.exists(F.sequence(F.lit(1), F.size("equal") - F.col("n") + 1), lambda start: in_window(start) * 100 >= F.col("n") * percent)
    return sized.where(close).groupBy("id", "item").agg(
        F.max(F.aggregate("equal", F.lit(0), lambda a, b: a + b)).alias("overlap_words")
    ).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "overlap_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, all columns unchanged.

    Rows with a null id stay, because passages are reported by id. An item of a single
    common word drops every document that holds the word, so choose the items with care.
    """
    found = find_benchmark_passages(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("__id")).distinct()
    return docs.join(found, docs[id_col] == found["__id"], "left_anti")
