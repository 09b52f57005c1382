"""Words of an Arrow text column as numpy arrays.

The operators that look at every word of a corpus read the UTF-8 bytes of a
column directly: word borders come from byte classes and each word gets a
64-bit hash, so no Python object is made per word.  This is exact on UTF-8
because all bytes that separate words here are ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; keeps the working arrays in the processor's cache.
PIECE_BYTES = 1 << 18
# Text handed to one step of an operator, unless a single document is longer.
SLICE_BYTES = 4 << 20

MULTIPLIER = 0x9E3779B97F4A7C15
WINDOW_MULTIPLIER = 0xD6E8FEB86659FD93

_BYTES = np.arange(256)
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
# Words of lower-cased text: digits, a to z and everything beyond ASCII.
ALPHANUMERIC = ((_LOWERED >= 48) & (_LOWERED <= 57)) | ((_LOWERED >= 97) & (_LOWERED <= 122)) | (_BYTES >= 128)
# Words between white space.
VISIBLE = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))

# 1: ASCII letters; 2: visible ASCII signs but the apostrophe, which is 3; 0: all others.
BYTE_KINDS = np.where((_LOWERED >= 97) & (_LOWERED <= 122), 1, np.where(
    (_BYTES > 32) & (_BYTES < 127) & ~((_BYTES >= 48) & (_BYTES <= 57)), np.where(_BYTES == 39, 3, 2), 0)).astype(np.uint8)

_CODES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_LOWERED_CODES = _CODES[_LOWERED]


@dataclass
class Words:
    """Words of several documents: ``first[d]:first[d + 1]`` are those of document ``d``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its values in them; null is empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer document."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        powers = np.full(size + 1, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers)
    return of(MULTIPLIER), of(pow(MULTIPLIER, -1, 2**64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``starts`` and ``ends`` are ascending."""
    codes = _LOWERED_CODES if lower else _CODES
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(starts, low + PIECE_BYTES))
        size = int(ends[to - 1] - low)
        powers, inverse = _powers(max(2 * PIECE_BYTES, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low:low + size]] * powers[:size], out=sums[1:])
        begin = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[begin]) * inverse[begin]
        at = to
    return mix(hashes)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def split_words(texts: pa.Array, classes: np.ndarray, lower: bool = False, hashed: bool = True,
                borders: np.ndarray | None = None) -> Words:
    """Words of each text: the longest runs of bytes in ``classes``, hashed if asked for.

    ``borders[a, b]`` says that a word also ends between bytes of kinds a and b of
    ``BYTE_KINDS``.
    """
    data, offsets = text_bytes(texts)
    inside = classes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    if borders is not None and len(data):
        kinds = BYTE_KINDS[data]
        parted = borders[kinds[:-1], kinds[1:]]
        opens[1:] |= parted
        closes[:-1] |= parted
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = hash_spans(data, starts, ends, lower) if hashed else np.zeros(0, np.uint64)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all windows of ``size`` words inside one document, and their hashes."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for offset in range(size):
        total *= np.uint64(WINDOW_MULTIPLIER)
        total += words.hashes[offset:offset + n]
    document = words.document
    at = np.flatnonzero(document[:n] == document[size - 1:])
    return at, mix(total[at])


def sequence_hashes(words: Words) -> np.ndarray:
    """Two 64-bit hashes of each text's sequence of words."""
    out = np.zeros((len(words.counts), 2), np.uint64)
    filled = np.flatnonzero(words.counts)
    if len(filled):
        place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
        powers, inverse = _powers(1 << int(words.counts.max()).bit_length())
        for column, factors in enumerate((powers, inverse)):
            out[filled, column] = np.add.reduceat(mix(words.hashes + np.uint64(column)) * factors[place], words.first[filled])
    return mix(out + words.counts[:, None].astype(np.uint64))
