"""Encode texts to token ids and decode them, reusing chunks that documents share.

A rolling hash over the last eight bytes cuts texts into chunks, so equal passages are cut
alike wherever they stand. In each slice of a partition every different chunk is encoded
once. A cut may fall inside a word; such a join is repaired by encoding the text around it
anew, up to the white space on both sides. There both encodings agree, because no token of
the tokenizers supported here crosses white space.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keygraph.llm.word_encoder import gather, load_tokenizer, word_encoder
from keygraph.llm.words import Words, range_hashes, sliced_texts

#: A chunk ends where this many bits of the rolling hash are zero: after 256 bytes on average.
CUT_BITS = 8

_CODES = np.random.default_rng(8).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Byte positions at which a new chunk begins; each depends on the eight bytes before it only."""
    rolling = _CODES[data]
    for step in (1, 2, 4):
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    return np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1


def encode_slice(encoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids begin and end."""
    words = Words(data, offsets)
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    hashes, cuts = words.hashes(), cut_points(data)
    before_start, before_end = np.searchsorted(cuts, words.starts, "right"), np.searchsorted(cuts, words.ends, "left")
    torn = before_start < before_end  # the cut is inside the word
    opens = np.ones(n + 1, bool)
    opens[1:n] = torn[1:] | torn[:-1] | (before_start[1:] > before_end[:-1])
    opens[words.splits] = True
    bounds = np.flatnonzero(opens)
    chunks, first, which = np.unique(range_hashes(hashes, bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
    sizes = np.diff(bounds)[first]
    chosen = gather(np.arange(n), bounds[:-1][first], sizes)
    once = Words.__new__(Words)
    once.data, once.starts, once.ends = words.data, words.starts[chosen], words.ends[chosen]
    ids, lengths = encoder.encode(once, hashes[chosen])
    sums = np.concatenate([[0], np.cumsum(lengths)])
    ends = sums[np.cumsum(sizes)]
    starts = sums[np.cumsum(sizes) - sizes]
    length = (ends - starts)[which]
    places = np.concatenate([[0], np.cumsum(length)])
    return gather(ids, starts[which], length), places[np.searchsorted(bounds, words.splits)]


def _encode(batches, path: str):
    encoder = word_encoder(path)
    for batch in batches:
        for first, end, data, offsets in sliced_texts(batch.column(1)):
            ids, splits = encode_slice(encoder, data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(splits.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists], names=["id", "token_ids"])


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, token_ids)`` for every row, as the tokenizers library encodes the whole text
    without adding special tokens.

    The tokenizer must drop white space. Null and empty texts have no ids (an empty array);
    ids are whole numbers and may be null or repeat. The file must be readable on every executor.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(partial(_encode, path=tokenizer_path), "id long, token_ids array<int>").withColumnRenamed("id", id_col)


def _decode(batches, path: str):
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        for batch in batches:
            texts = tokenizer.decode_batch(batch.column(1).to_pylist(), skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "token_ids", "decoded"])
        return
    # Without a decoder step, the library joins the tokens by one space.
    tokens = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], pa.string())
    for batch in batches:
        lists = batch.column(1)
        texts = pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), tokens.take(lists.flatten()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(texts, " ")], names=["id", "token_ids", "decoded"])


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the text the library decodes from ``token_ids`` with special tokens kept."""
    return encoded.select(F.col(id_col).alias("id"), "token_ids").mapInArrow(
        partial(_decode, path=tokenizer_path), "id long, token_ids array<int>, decoded string"
    ).withColumnRenamed("id", id_col)
