"""Splitting text into words and hashing them, natively and with numpy.

A word is a longest run of characters other than ASCII white space (space,
tab, line feed, vertical tab, form feed, carriage return). The numpy part
works on whole Arrow columns at once, so no Python code runs per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words hashed at a time, which bounds the size of temporary arrays.
_HASHED_AT_ONCE = 200_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null."""
    words = F.array_remove(F.split(text, SPACE_CLASS + "+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


@dataclass
class Words:
    """Words of a column of texts: their 64-bit hashes, and where each text's words begin."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_of_word(self) -> np.ndarray:
        """For each word, the position of its text in the column."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def as_one_array(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """``column`` as one large-string array, null replaced by the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_string()).combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_string())
    return pc.fill_null(column.cast(pa.large_string()), "")


def hash_words(column: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """Split and hash every text of ``column``; ``lower`` first lower-cases A-Z."""
    texts = as_one_array(column)
    if not len(texts):
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    _, bounds, content = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.diff(bounds) > 0
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begins), np.uint64)
    for i in range(0, len(begins), _HASHED_AT_ONCE):
        hashes[i : i + _HASHED_AT_ONCE] = _hash(
            data, inside, begins[i : i + _HASHED_AT_ONCE], ends[i : i + _HASHED_AT_ONCE], lower
        )
    return Words(hashes, np.searchsorted(begins, bounds))


def _hash(data: np.ndarray, inside: np.ndarray, begins: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Polynomial hashes of the words between ``begins`` and ``ends``."""
    a, b = begins[0], ends[-1]
    part = data[a:b]
    if lower:
        part = _LOWER[part]
    starts = begins - a
    spans = np.diff(np.append(starts, b - a))
    place = np.arange(b - a) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), _STEP, np.uint64)
    powers[0] = 1
    values = _BYTE_VALUE[part]
    values *= np.multiply.accumulate(powers)[place]
    values *= inside[a:b]
    return mix(np.add.reduceat(values, starts) + (ends - begins).astype(np.uint64) * _STEP)


def hash_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` consecutive words of one text, and each window's first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = words.hashes[:n].copy()
    for i in range(1, length):
        rolled *= _STEP
        rolled += words.hashes[i : n + i]
    text = words.text_of_word
    starts = np.flatnonzero(text[:n] == text[length - 1 :])
    return mix(rolled[starts]), starts
