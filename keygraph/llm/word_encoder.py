"""Token ids of words, taken from a tokenizer file and remembered per worker process.

For tokenizers that drop white space, the ids of a text are the ids of its words in a row:
no token crosses white space. So every different word is encoded once per worker by the
tokenizers library, and texts are put together from those ids. Plain Latin words skip the
library's normalising and splitting steps, which leave them as they are.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from keygraph.llm.words import Words

#: Words that one worker remembers; when more have come, it starts afresh.
MAX_WORDS = 1_500_000

_encoders: dict[str, "WordEncoder"] = {}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + length]`` one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def load_tokenizer(path: str):
    """The tokenizer in ``path``, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_encoder(path: str) -> "WordEncoder":
    """The encoder of this process for the tokenizer file ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(load_tokenizer(path))
    return _encoders[path]


def _parts(word: str) -> tuple[str, str]:
    """A plain Latin word apart from the stops behind it; the split pattern always parts them."""
    core = word.rstrip(".,;:!?%&*#$")
    if core and _is_plain(core):
        return core.lower(), word[len(core) :]
    return word, ""


def _is_plain(word: str) -> bool:
    """Latin letters only, each with a single small form."""
    return word.isalpha() and max(word) < "ɐ" and "İ" not in word


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.letters = _byte_letters()
        samples = ["the", "été", "straße", "ordinary"]
        self.direct = self._whole_ids(samples) == [self._plain_ids(w) for w in samples]
        self._forget()

    def _whole_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_ids(self, word: str) -> list[int]:
        """Ids of a plain word in small letters, from the vocabulary's merges alone."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and the number of ids of each word."""
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            if len(self.keys) + len(keys) > MAX_WORDS:
                self._forget()
                known[:] = False
            self._learn(words, keys[~known], first[~known])
            at = np.searchsorted(self.keys, keys)
        starts, lengths = self.starts[at][which], self.lengths[at][which]
        return gather(self.ids, starts, lengths), lengths

    def _learn(self, words: Words, keys: np.ndarray, first: np.ndarray) -> None:
        data = words.data.tobytes()
        pairs = [_parts(data[a:b].decode("utf-8", "replace")) for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        parts: dict[str, list[int]] = {"": []}
        rest = []
        for part in {p for pair in pairs for p in pair if p}:
            if self.direct and _is_plain(part) and part == part.lower():
                parts[part] = self._plain_ids(part)
            else:
                rest.append(part)
        parts.update(zip(rest, self._whole_ids(rest)))
        pieces = [parts[p] for pair in pairs for p in pair]
        lengths = np.array([len(p) for p in pieces], np.int64).reshape(-1, 2).sum(axis=1)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts = np.insert(self.starts, place, starts)
        self.lengths = np.insert(self.lengths, place, lengths)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(pieces), np.uint32)])
