"""Tokenize texts piece by piece, so that each distinct piece is encoded once.

Pieces end at white space and between ASCII letters and signs.  The two tokenizer
families handled here never join characters across these borders, so the tokens
of a text are those of its pieces:

- byte-level BPE with the usual split pattern takes one blank before a word
  into the word; other white space makes pieces of its own;
- lower-casing word BPE drops white space.

Texts with white space beyond ASCII or with the spelling of a special token are
given to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskstream.llm.text_arrays import VISIBLE, Words, hash_spans, split_words

# Between a letter and any sign; between a sign and a letter unless it may begin a contraction ('s).
SIGN_BORDERS = np.zeros((4, 4), bool)
SIGN_BORDERS[1, 2] = SIGN_BORDERS[1, 3] = SIGN_BORDERS[2, 1] = True

WHOLE = "[\u0085   -     　]|<\\|"
# Distinct pieces a worker remembers before it starts anew (about 60 MB).
REMEMBERED_PIECES = 2_000_000



def read_tokenizer(path: str, family: str) -> str:
    """The tokenizer file's text, after a check that it splits as ``family`` (byte or word) does."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    found = json.loads(text)
    split = found.get("pre_tokenizer") or {}
    byte = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    word = any(x.get("behavior") == "Removed" and x.get("invert") for x in split.get("pretokenizers", []))
    special = [x["content"] for x in found.get("added_tokens", [])]
    if not {"byte": byte and not found.get("normalizer"), "word": word}[family] or \
            not all(x.startswith("<|") for x in special):
        raise ValueError(f"{path} does not split text as {family}-level BPE does")
    return text


class Encoder:
    """A tokenizer with a compact memory of the pieces it has encoded.

    A piece takes 16 bytes and its ids: sorted hashes, and for each the place and
    number of its ids in one array.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begins = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.sizes, self.ids, self.used = np.zeros(0, np.int32), np.zeros(1 << 16, np.int32), 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin in ``self.ids``, and their number; ``hashes`` ascend."""
        if len(self.keys) > REMEMBERED_PIECES or self.used > 16 * REMEMBERED_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != hashes[inside]
        if new.any():
            found = self.encode([data[a:b].tobytes().decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.empty(self.used + 2 * len(ids), np.int32)])
            self.ids[self.used:self.used + len(ids)] = ids
            begins = self.used + np.cumsum(sizes) - sizes
            self.used += len(ids)
            self.keys = np.insert(self.keys, at[new], hashes[new])
            self.begins = np.insert(self.begins, at[new], begins)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            at = np.searchsorted(self.keys, hashes)
        return self.begins[at], self.sizes[at].astype(np.int64)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> Encoder:
    """The encoder that all tasks of one Python worker share."""
    return Encoder(tokenizer)


def set_apart(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts with those to encode whole made empty, and the rows of these."""
    texts = texts.fill_null("")
    whole = pc.match_substring_regex(texts, WHOLE)
    return pc.if_else(whole, "", texts), np.flatnonzero(whole.to_numpy(zero_copy_only=False))


def spaced_pieces(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces for byte-level BPE, in groups of (words, starts, ends, documents, hashes)."""
    words = split_words(texts, VISIBLE, hashed=False, borders=SIGN_BORDERS)
    data, starts, document = words.data, words.starts, words.document
    begins, ends = words.offsets[:-1], words.offsets[1:]
    before = np.concatenate([[0], words.ends[:-1]]) if len(starts) else starts
    opening = words.first[:-1][words.counts > 0]
    before[opening] = begins[words.counts > 0]
    gap = starts - before
    blank = (gap > 0) & (data[starts - 1] == 32) if len(starts) else gap > 0
    last = begins.copy()
    last[words.counts > 0] = words.ends[words.first[1:][words.counts > 0] - 1]
    rest, other, tail = gap > 1, (gap > 0) & ~blank, ends > last
    for low, high, of in ((starts - blank, words.ends, document), (before[rest], starts[rest] - 1, document[rest]),
                          (starts[other] - 1, starts[other], document[other]),
                          (last[tail], ends[tail], np.flatnonzero(tail))):
        if len(low):
            yield words, low, high, of, hash_spans(data, low, high)
