"""Finding passages that repeat themselves, such as a line written over and over.

Two occurrences of the same words that can't be extended on either side form a
maximal pair. If they lie no farther apart than they are long, they touch or
overlap, and together they are one stretch whose period is their distance. So
the maximal pairs within that distance are exactly the periodic runs. They are
found in the tree of intervals of common words (LCP intervals) over a text's sorted suffixes,
from the deepest interval up.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smogline.llm.words import Words, as_one_array, hash_windows, hash_words

#: Words that a run has at least.
MIN_RUN_WORDS = 12
#: Bytes of text searched at a time, longer texts alone, which bounds memory.
_SEARCHED_AT_ONCE = 4_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    A run is a stretch of consecutive words in which words ``period`` apart
    are equal, ``period`` being the smallest such distance. It has at least
    ``min_words`` words and twice its period, and no neighbouring word extends it.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    text (the words kept, joined by single spaces), n_words, n_removed and runs, an array of
    (start, length, period) in words, by start and then period. A null or
    empty text has no words and no runs; its new text is empty. Every row is judged
    by itself, so repeated ids stay, and an empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                yield _collapse(part, min_words)

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, text string, n_words long, n_removed long, runs {runs}"
    )


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of bounded text, a longer text alone."""
    first = size = 0
    for i, length in enumerate(pc.binary_length(as_one_array(batch["text"])).to_pylist()):
        if i > first and size + length > _SEARCHED_AT_ONCE:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += length
    if first < len(batch):
        yield batch.slice(first)


def _collapse(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    texts = as_one_array(docs["text"])
    words = hash_words(texts)
    found = find_runs(words, min_words)
    removed = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(removed, found[:, 0] + found[:, 2], 1)
    np.add.at(removed, found[:, 0] + found[:, 1], -1)
    removed = np.cumsum(removed[:-1]) > 0
    gone = np.diff(np.concatenate(([0], np.cumsum(removed)))[words.offsets])
    kept = []
    for i, text in enumerate(texts.cast(pa.large_binary())):
        own = text.as_py().split()  # of bytes, this cuts at ASCII white space only
        if gone[i]:
            own = [word for word, drop in zip(own, removed[words.offsets[i] :].tolist()) if not drop]
        kept.append(b" ".join(own))
    at = np.searchsorted(found[:, 0], words.offsets)
    found[:, 0] -= np.repeat(words.offsets[:-1], np.diff(at))
    runs = pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], fields=list(_RUN))
    return pa.RecordBatch.from_arrays(
        [
            docs["doc_id"],
            pa.array(kept, pa.binary()).cast(pa.string()),
            pa.array(words.counts, pa.int64()),
            pa.array(gone, pa.int64()),
            pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs),
        ],
        ["doc_id", "text", "n_words", "n_removed", "runs"],
    )


def find_runs(words: Words, min_words: int = MIN_RUN_WORDS) -> np.ndarray:
    """Rows of (first word, length, period) of all runs of all texts, by first word and then period.

    A run's two overlapping halves share at least half of its words, so only
    texts in which that many words occur twice are searched.
    """
    least = max(1, -(-min_words // 2))
    texts = _texts_with_repeats(words, least)
    if not len(texts):
        return np.empty((0, 3), np.int64)
    sizes = words.counts[texts]
    begins = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(words.offsets[texts] - begins, sizes)
    text = np.repeat(np.arange(len(texts)), sizes)
    _, spelled = np.unique(words.hashes[places], return_inverse=True)
    order, common = _sorted_suffixes(spelled, text, np.repeat(begins + sizes, sizes))
    left = np.concatenate(([-1], spelled[:-1]))
    left[begins] = -1
    runs = _close_maximal_pairs(order, common, left, least, min_words)
    found = np.array([(places[a], length, period) for (a, length), period in runs.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 1], found[:, 2], found[:, 0]))]


def _texts_with_repeats(words: Words, length: int) -> np.ndarray:
    """Texts in which some ``length`` consecutive words occur twice."""
    windows, starts = hash_windows(words, length)
    text = words.text_of_word[starts]
    keys = windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    twice = keys[order[1:]] == keys[order[:-1]]
    return np.unique(text[order[1:][twice]])


def _sorted_suffixes(spelled: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes in sorted order, and how many words each shares with the one before.

    Suffixes are ranked by their first 1, 2, 4, ... words, each time only those
    that still tie with others. A rank is the place in sorted order at which the
    ties begin, so refining some leaves the others right. Two suffixes' common words are
    read off the ranks of all steps, the longest first.
    """
    n = len(spelled)
    rank = np.empty(n, np.int32)
    order = np.lexsort((spelled, text))
    open_, steps, width = order, [], 1
    keys = text.astype(np.int64) * (n + 1) + spelled
    at = np.arange(n)  # where in sorted order the open suffixes stand
    while True:
        sorted_keys = keys[open_] if width == 1 else keys
        new = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
        first = np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[open_] = first
        steps.append(rank)
        alone = new & np.concatenate((new[1:], [True]))
        open_, at = open_[~alone], at[~alone]
        if not len(open_):
            break
        after = open_ + width
        inside = after < ends[open_]
        following = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[open_].astype(np.int64) * (n + 1) + following
        by_key = np.argsort(keys, kind="stable")
        open_, keys = open_[by_key], keys[by_key]
        order[at] = open_
        width *= 2
    common = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for i in reversed(range(len(steps))):
        inside = (a < ends[order[:-1]]) & (b < ends[order[1:]])
        same = inside & (steps[i][np.minimum(a, n - 1)] == steps[i][np.minimum(b, n - 1)])
        a += same << i
        b += same << i
        common[1:] += same << i
    return order, common


def _close_maximal_pairs(
    order: np.ndarray, common: np.ndarray, left: np.ndarray, least: int, min_words: int
) -> dict[tuple[int, int], int]:
    """The runs (first word, length) and their periods.

    Each interval lists its suffixes in text order, and each suffix belongs to the class of the
    word on its left. Where two intervals meet, the shorter list goes into the longer one; a suffix
    and its neighbours there share exactly the words common to both intervals, so they
    can't be extended to the right, and if their classes differ, not to the left either.
    Neighbours are enough: a further occurrence in between means a smaller period. That one belongs to a
    deeper interval, which comes first, so the first period noted for a stretch is its smallest.
    """
    near = np.flatnonzero(common >= least)
    if not len(near):
        return {}
    runs: dict[tuple[int, int], int] = {}
    classes = left.tolist()
    # Groups of neighbouring suffixes with enough common words; each is one subtree.
    for group in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
        lists, shared = [[int(order[group[0] - 1])]], []
        for place, depth in zip(order[group].tolist(), common[group].tolist()):
            while shared and shared[-1] >= depth:
                _join(lists, shared.pop(), classes, min_words, runs)
            lists.append([place])
            shared.append(depth)
        while shared:
            _join(lists, shared.pop(), classes, min_words, runs)
    return runs


def _join(lists: list[list[int]], depth: int, classes: list[int], min_words: int, runs: dict) -> None:
    """Join the last two intervals, whose suffixes have ``depth`` words in common."""
    short, long = lists.pop(), lists.pop()
    if len(short) > len(long):
        short, long = long, short
    spots = [bisect(long, place) for place in short]
    for place, spot in zip(short, spots):
        if spot and place - long[spot - 1] <= depth:
            _note(long[spot - 1], place, depth, classes, min_words, runs)
        if spot < len(long) and long[spot] - place <= depth:
            _note(place, long[spot], depth, classes, min_words, runs)
    for place, spot in zip(reversed(short), reversed(spots)):
        long.insert(spot, place)
    lists.append(long)


def _note(a: int, b: int, depth: int, classes: list[int], min_words: int, runs: dict) -> None:
    length = b - a + depth
    if length >= min_words and classes[a] != classes[b]:
        runs.setdefault((a, length), b - a)
