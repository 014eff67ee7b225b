"""Write token ids of whole documents as compressed binary blocks, and read them back.

A token file set is a folder with two Parquet tables. ``frequencies`` holds the shared
frequency table. ``blocks`` holds the coded blocks: each has whole documents in ascending
id order, and blocks are numbered in that order too, so a document's place in the stream of
all ids follows from the block totals.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.llm.range_coder import FrequencyTable, decode_block, encode_block
from keygraph.llm.word_encoder import load_tokenizer, word_encoder
from keygraph.llm.words import Words, sliced_texts
from keygraph.session import run_folder

#: A block closes with the document that fills it up to this many ids.
BLOCK_TOKENS = 1 << 19

_BLOCK = (
    "part int, block int, doc_ids binary, lengths binary, n_tokens long, payload binary, "
    "checkpoints array<struct<word: long, states: binary>>, crc32 long"
)


def _encode(batches, path: str, end_id: int, width: int):
    """Ids of whole texts as packed 16-bit or 32-bit integers, each text closed by ``end_id``."""
    encoder = word_encoder(path)
    for batch in batches:
        for first, end, data, offsets in sliced_texts(batch.column(1)):
            words = Words(data, offsets)
            ids, lengths = encoder.encode(words, words.hashes())
            splits = np.concatenate([[0], np.cumsum(lengths)])[words.splits]
            packed = np.insert(ids, splits[1:], end_id).astype(f"<u{width}").tobytes()
            bounds = pa.array(((splits + np.arange(len(splits))) * width).astype(np.int32))
            column = pa.Array.from_buffers(pa.binary(), end - first, [None, bounds.buffers()[1], pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), column], names=["id", "packed"])


def _count(batches, width: int, size: int):
    counts = np.zeros(size, np.int64)
    for batch in batches:
        counts += np.bincount(_unpack(batch.column(0), width)[0], minlength=size)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"token": pa.array(seen.astype(np.int32)), "n": pa.array(counts[seen])})


def _unpack(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a packed column in a row, and how many each row has."""
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // width
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int32, 1, column.offset * 4)[0]
    return np.frombuffer(data, f"<u{width}", int(lengths.sum()), int(first)), lengths


def _write_blocks(batches, width: int, frequencies):
    from pyspark import TaskContext

    table, part, number = FrequencyTable(frequencies.value), TaskContext.get().partitionId(), 0
    ids, lengths, docs, held = [], [], [], 0

    def block():
        nonlocal number
        row = encode_block(np.concatenate(ids), table)
        row |= {"part": part, "block": number, "doc_ids": np.concatenate(docs).astype("<i8").tobytes(), "lengths": np.concatenate(lengths).astype("<i8").tobytes()}
        number += 1
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    for batch in batches:
        tokens, n = _unpack(batch.column(1), width)
        names = batch.column(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(n)
        row = 0
        while row < len(n):
            done = ends[row - 1] if row else 0
            end = min(len(n), int(np.searchsorted(ends, done + BLOCK_TOKENS - held)) + 1)
            ids.append(tokens[done : ends[end - 1]].astype(np.uint32))
            lengths.append(n[row:end])
            docs.append(names[row:end])
            held, row = held + int(ends[end - 1] - done), end
            if held >= BLOCK_TOKENS:
                yield block()
                ids, lengths, docs, held = [], [], [], 0
    if docs:
        yield block()


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("n_tokens", pa.int64()),
    ("payload", pa.binary()), ("checkpoints", pa.list_(pa.struct([("word", pa.int64()), ("states", pa.binary())]))), ("crc32", pa.int64()),
])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Encode every whole text, append ``end_id`` to each, and write them to the new ``folder``.

    Rows are written in ascending id order. Null texts count as empty and have the end id
    only. Rows with a null id cannot be addressed in the files: the call fails for them.
    Ids are whole numbers, and rows that repeat one are all written. An empty table gives a valid set without blocks.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    size = max(tokenizer.get_vocab_size(), end_id + 1)
    width = 2 if size <= 1 << 16 else 4
    checked = F.when(F.col(id_col).isNull(), F.raise_error(F.lit("a document without an id cannot be written to token files"))).otherwise(F.col(id_col))
    source = docs.select(checked.cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    source.mapInArrow(partial(_encode, path=tokenizer_path, end_id=end_id, width=width), "id long, packed binary").write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    encoded.select("packed").mapInArrow(partial(_count, width=width, size=size), "token int, n long").groupBy("token").agg(
        F.sum("n").alias("n")
    ).coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(_frequencies(spark, folder, size))  # one number per token of the vocabulary
    encoded.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        partial(_write_blocks, width=width, frequencies=shared), _BLOCK
    ).write.parquet(f"{folder}/blocks")
    return folder


def _frequencies(spark: SparkSession, folder: str, size: int) -> np.ndarray:
    counts = np.zeros(size, np.int64)
    seen = spark.read.parquet(f"{folder}/frequencies").toPandas()
    counts[seen["token"].to_numpy()] = seen["n"].to_numpy()
    return FrequencyTable.from_counts(counts).frequencies


def _read_blocks(batches, frequencies):
    table = FrequencyTable(frequencies.value)
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_block(row, table)
            docs, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
            ends = np.cumsum(lengths)
            bounds = np.concatenate([[0], ends])
            for a in range(0, len(docs), 1000):
                b = min(len(docs), a + 1000)
                lists = pa.ListArray.from_arrays(
                    pa.array((bounds[a : b + 1] - bounds[a]).astype(np.int32)), pa.array(ids[bounds[a] : bounds[b]].view(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[a:b]), pa.array(row["before"] + bounds[a:b]), lists], names=["id", "start", "token_ids"]
                )


def read_token_files(spark: SparkSession, folder: str, vocabulary: int) -> DataFrame:
    """``(id, start, token_ids)`` of every document in the files; ``start`` counts all ids before it.

    Blocks are decoded in parallel, and each is checked against its checksum.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per written partition, whatever the number of documents.
    parts = totals.select("part", F.expr("sum(total) over (order by part) - total").alias("part_start"))
    within = F.expr("sum(n_tokens) over (partition by part order by block) - n_tokens")
    placed = blocks.select("part", "block", "n_tokens").withColumn("within", within).join(F.broadcast(parts), "part").select(
        "part", "block", (F.col("part_start") + F.col("within")).alias("before")
    )
    shared = spark.sparkContext.broadcast(_frequencies(spark, folder, vocabulary))
    return blocks.join(placed, ["part", "block"]).mapInArrow(
        partial(_read_blocks, frequencies=shared), "id long, start long, token_ids array<int>"
    )


def _checksums(batches):
    for batch in batches:
        lists = batch.column(2)
        flat, offsets = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.asarray(lists.offsets)
        offsets = offsets - offsets[0]
        sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_report(docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as token files below the shared checkpoint folder and report what they hold.

    One row per document, from the files: id, ``start``, ``n_tokens`` (with the end id) and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    folder = write_token_files(docs, run_folder(spark, "token_files"), tokenizer_path, end_id, id_col, text_col)
    size = max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1)
    return read_token_files(spark, folder, size).mapInArrow(_checksums, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
