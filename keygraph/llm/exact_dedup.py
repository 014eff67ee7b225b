"""Exact duplicates of whole texts, found by merging sorted runs of digests along a tree.

Every text becomes a digest of its normalised form. Rows start in one of
``fan_in ** rounds`` slots chosen by id. In each round every task sorts its entries by digest
and folds equal neighbours into one, which makes a run. A slot sends its run to the slots that
differ from it in one digit only, by the matching digit of the digest. Each receiver brings the
runs of ``fan_in`` slots into one order and folds equal neighbours again: the smallest identifier
and the number of texts stay. After the last round a digest has met all its copies. A text
repeated millions of times thus moves as at most ``fan_in`` entries per slot, and a task
holds one entry at a time; its sort spills to disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keygraph.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """Null as empty, and every run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _fold(entries: DataFrame, least: Column, n: Column) -> DataFrame:
    """One entry for each digest of a slot, from runs in digest order.

    ``least`` is a struct. Spark aggregates structs by sorting, on both sides of the
    exchange, and not in a hash table: tasks send sorted runs, and receivers merge them in one pass.
    """
    return entries.groupBy("slot", "digest", "check").agg(F.min(least).alias("least"), n.alias("n"))


def merge_runs(runs: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """Merge the runs ``(slot, digest, check, least, n)`` until equal digests have met.

    ``check`` is a second, independent hash of the same text. Entries merge only if both
    agree, so an identifier that is kept has been verified at every level of the tree.
    """
    for level in range(rounds):
        weight = fan_in ** level
        digit = F.floor(F.col("slot") / weight) % fan_in
        wanted = F.floor(F.pmod("check", F.lit(fan_in**rounds)) / weight) % fan_in
        sent = runs.withColumn("slot", (F.col("slot") + (wanted - digit) * weight).cast("int"))
        runs = _fold(sent, F.col("least"), F.sum("n"))
    return runs


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16, rounds: int = 2
) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest id among the rows with an equal text. Nulls count as empty
    texts. A null id is larger than all others, so it is kept only if its group has no
    other id. Rows that repeat an id and its text all get the same verdict; see
    :func:`drop_exact_duplicates`. Other columns are ignored; an empty table gives no rows.
    """
    text = normalised_text(F.col(text_col))
    digests = cut_lineage(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("check"),
            F.pmod(F.xxhash64("id"), F.lit(fan_in**rounds)).cast("int").alias("slot"),
        )
    )
    first = _fold(digests, F.struct(F.col("id").isNull().alias("missing"), "id"), F.count(F.lit(1)))
    merged = merge_runs(first, fan_in, rounds).select("digest", "check", F.col("least.id").alias("keep_id"), "n")
    # The answer goes back down through one entry per slot, which spreads the rows of a
    # large group over all slots.
    answers = first.select("slot", "digest", "check").join(merged, ["digest", "check"])
    return digests.join(answers, ["slot", "digest", "check"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged: one row for each different text.

    Of rows that repeat both id and text, one stays.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("__id"), F.unhex("text_sha256").alias("__digest")
    ).distinct()
    keyed = docs.withColumn("__text_digest", F.unhex(F.sha2(normalised_text(F.col(text_col)), 256)))
    joined = keyed.join(kept, keyed[id_col].eqNullSafe(kept["__id"]) & (keyed["__text_digest"] == kept["__digest"]))
    once = joined.withColumn("__row", F.expr("row_number() over (partition by __id, __digest order by __id)"))
    return once.where("__row = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
