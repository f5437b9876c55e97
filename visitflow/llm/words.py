"""Splitting and hashing the words of whole Arrow text columns with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 21

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


class TextSlice(NamedTuple):
    """Some consecutive rows of a text column as one run of UTF-8 bytes."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word positions in a slice: first byte, end, and row within the slice."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The rows of a string column in slices of about `limit` bytes; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    values = texts.fill_null("").cast(pa.large_string())
    _, ends, data = values.buffers()
    offsets = np.frombuffer(ends, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def split_words(part: TextSlice) -> Words:
    """Every word of the slice; words never span two rows."""
    solid = ~BLANK[part.data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = part.offsets[(part.offsets > 0) & (part.offsets < len(solid))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(part.offsets, start, "right") - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


def hash_words(part: TextSlice, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    size = len(part.data) + 1
    powers = np.full(size, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(size, np.uint64)
    np.cumsum(_BYTE_VALUES[part.data] * powers[:-1], out=sums[1:])
    back = np.full(size, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return _mixed((sums[words.end] - sums[words.start]) * back[words.start])


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every `n` consecutive word hashes, at the first one's index."""
    count = max(0, len(hashes) - n + 1)
    total, done = np.zeros(count, np.uint64), 0
    # Sequences of 1, 2, 4 ... words, put together to `n`.
    block, width, factor = hashes, 1, int(_BASE)
    while True:
        if n & width:
            total = total * np.uint64(factor) + block[done : done + count]
            done += width
        if done == n:
            return _mixed(total)
        block = block[:-width] * np.uint64(factor) + block[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
