"""Prepare a training corpus: from raw documents to token ids in five stages.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before
it kept, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.chunked_bpe import encode_texts
from keygraph.llm.decontaminate import drop_contaminated
from keygraph.llm.exact_dedup import drop_exact_duplicates
from keygraph.llm.near_dedup import drop_near_duplicates
from keygraph.llm.quality import score_quality
from keygraph.llm.queries import GOOD_SCORE, tokenizer_file
from keygraph.session import run_folder
from keygraph.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough; a document without an id stays."""
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"))
    rejected = scored.where(F.col("score") < GOOD_SCORE).select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["__id"], "left_anti")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_first_copies),
    ("near-duplicate dedup", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("token encoding", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes Parquet that the next one reads."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
