"""Corpus jobs over a folder of Parquet tables: each reads its whole tables with production settings.

The tokenizer file is found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.chunked_bpe import decode_ids, encode_texts
from keygraph.llm.decontaminate import find_benchmark_passages
from keygraph.llm.exact_dedup import exact_duplicates
from keygraph.llm.importance import score_likeness
from keygraph.llm.line_dedup import remove_shared_lines
from keygraph.llm.main_text import extract_main_text
from keygraph.llm.near_dedup import near_duplicates
from keygraph.llm.phrases import cohesive_phrases
from keygraph.llm.quality import score_quality
from keygraph.llm.repeated_passages import remove_repeated_passages
from keygraph.llm.token_files import token_file_report
from keygraph.llm.url_rules import judge_urls
from keygraph.sources.tables import read_table

#: Listed hosts and path prefixes, and what holds for urls below them.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Documents that score at least this are good enough to train on.
GOOD_SCORE = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the longest listed url rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document when 20-word passages seen earlier are removed."""
    left = remove_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files and report each one's place in them."""
    return token_file_report(read_table(spark, root, "documents"), tokenizer_file())


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the first one with the same text."""
    return exact_duplicates(read_table(spark, root, "documents"))


def document_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, root, "documents"), tokenizer_file())
    return decode_ids(encoded, tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_target_draw(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents, by preference those that read like the benchmark."""
    return score_likeness(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document when lines that three or more documents share are removed."""
    left = remove_shared_lines(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return cohesive_phrases(read_table(spark, root, "documents"))
