"""The corpus pipeline and each of its stages, on a corpus made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from keygraph.llm.token_files import read_token_files, write_token_files
from keygraph.llm.word_encoder import load_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed: int, good: bool) -> str:
    """Well-formed nonsense, or nonsense full of digits and signs, which the labels call bad."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(["ba", "re", "ti", "no", "ku", "sel"], 3)) for _ in range(80)]
    if good:
        return ". ".join(" ".join(words[i : i + 10]).capitalize() for i in range(0, 80, 10)) + "."
    return " ".join(w.upper() + "!!! $$$ 0123456789 >>>" for w in words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentences(i, good=i % 2 == 0) for i in range(240)}
    texts[300] = texts[2]
    texts[302] = texts[4] + " Kubati."
    texts[304] = sentences(304, True) + " " + sentences(900, True)
    rows = [(i, t, "en", "made up", len(t)) for i, t in texts.items()] + [(None, sentences(306, True), None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, sentences(900, True)[:200])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_drop_what_they_should(spark, corpus):
    """Each stage gets what the one before it kept; the ids that it drops are known."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, corpus)
        assert left.columns == docs.columns, name
        before, after = ({r["doc_id"] for r in d.select("doc_id").collect()} for d in (docs, left))
        dropped.append(before - after)
        docs = spark.createDataFrame(left.collect(), docs.schema)
    bad = {i for i in range(240) if i % 2}
    assert len(dropped[0] & bad) > 110 and len(dropped[0] - bad) < 6
    assert dropped[1:] == [{300}, {302}, {304}]


def test_whole_pipeline(spark, corpus):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokens = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, corpus).collect()}
    assert 110 < len(tokens) < 130 and not {300, 302, 304} & tokens.keys()
    tokenizer = load_tokenizer(corpus_pipeline.tokenizer_file())
    for doc_id in (2, 4, 100):
        if doc_id in tokens:
            assert tokens[doc_id] == tokenizer.encode(sentences(doc_id, True), add_special_tokens=False).ids


def test_end_id_beyond_the_vocabulary(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    folder = write_token_files(docs, f"{scratch}/tokens", corpus_pipeline.tokenizer_file(), end_id=70_000)
    read = {r["id"]: r["token_ids"] for r in read_token_files(spark, folder, 70_001).collect()}
    assert read[2] == [70_000] and read[1][-1] == 70_000
