"""Removing passages that an earlier document already holds.

A passage counts as repeated when at least ``length`` consecutive words also
occur in a document with a smaller id. The earlier documents act as reference
shards, one per block of ids. Of each shard's suffix automaton only the states
at depth ``length`` decide whether a match is long enough, so a shard is held
as exactly those states: the hashes of its distinct ``length``-word factors.
Streaming a document over them marks every position whose match reaches the
threshold, and touching matches join into maximal spans.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.exchange import count_blocks, cut_points, pack_keys, unpack_keys
from smogline.llm.words import as_one_array, hash_windows, hash_words

#: Consecutive words that make a repeated passage.
MIN_REPEATED_WORDS = 13
_LAST_ID = 2**63 - 1


def remove_repeats(docs: DataFrame, length: int = MIN_REPEATED_WORDS) -> DataFrame:
    """Documents without the words of passages that an earlier document holds.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns doc_id, text (the words kept, joined by single spaces), n_words,
    n_removed and removed, the spans taken out as (first_word, n_words).
    A null text has no words. Rows with the same id are one document as
    far as order goes: they never remove each other's words. A null id
    counts as later than all others. An empty table gives an empty result.
    """
    blocks = count_blocks(docs)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    bounds = docs.select(
        F.percentile_approx(order, [i / blocks for i in range(1, blocks)], 20 * blocks)
    ).first()[0]
    bounds = np.array(bounds or [], np.int64)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left").astype(np.int32))

    placed = docs.select(block_of(order).alias("block"), "doc_id", order.alias("place"), "text")
    by_block = placed.groupBy("block")
    sent = by_block.applyInArrow(lambda t: _send(t, length, blocks), "bucket int, block int, keys binary")
    seen = sent.groupBy("bucket").applyInArrow(_seen_before, "block int, bucket int, seen binary")
    return by_block.cogroup(seen.groupBy("block")).applyInArrow(
        lambda t, answers: _remove(t, answers, length, blocks),
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<first_word: int, n_words: int>>",
    )


def _send(docs: pa.Table, length: int, buckets: int) -> pa.Table:
    """The block's distinct windows, cut into buckets."""
    keys = np.unique(hash_windows(hash_words(docs["text"]), length)[0])
    cuts = cut_points(keys, buckets)
    filled = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "bucket": pa.array(filled, pa.int32()),
            "block": pa.array(np.full(len(filled), docs["block"][0].as_py()), pa.int32()),
            "keys": pa.array([pack_keys(keys[cuts[i] : cuts[i + 1]]) for i in filled], pa.binary()),
        }
    )


def _seen_before(sent: pa.Table) -> pa.Table:
    """For each block, a bit per key it sent: whether a block of smaller ids sent it too."""
    sent = sent.sort_by("block")
    parts = [unpack_keys(x.as_py()) for x in sent["keys"]]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    seen = np.zeros(len(keys), bool)
    seen[order[1:]] = ranked[1:] == ranked[:-1]
    ends = np.cumsum([len(x) for x in parts])
    bits = [np.packbits(x).tobytes() for x in np.split(seen, ends[:-1])]
    return pa.table({"block": sent["block"], "bucket": sent["bucket"], "seen": pa.array(bits, pa.binary())})


def _remove(docs: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    docs = docs.sort_by("place")
    words = hash_words(docs["text"])
    keys, starts = hash_windows(words, length)
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    place = docs["place"].to_numpy()
    of_window = place[words.text_of_word[starts]]
    repeated = of_window[first][which] < of_window
    if len(distinct):
        repeated |= _unpack_seen(distinct, answers, buckets)[which]
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    depth[starts[repeated]] += 1
    depth[starts[repeated] + length] -= 1
    removed = np.cumsum(depth[:-1]) > 0
    gone = np.concatenate(([0], np.cumsum(removed)))[words.offsets]
    return pa.table(
        {
            "doc_id": docs["doc_id"].cast(pa.int64()),
            "text": pa.array(_kept_texts(docs["text"], ~removed, words.offsets, np.diff(gone)), pa.string()),
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(np.diff(gone), pa.int64()),
            "removed": _spans(removed, words.offsets),
        }
    )


def _unpack_seen(distinct: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The answers' bits, in the order of the block's sorted distinct windows."""
    sizes = np.diff(cut_points(distinct, buckets))
    answers = answers.sort_by("bucket")
    return np.concatenate(
        [
            np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=sizes[bucket.as_py()]).astype(bool)
            for bucket, bits in zip(answers["bucket"], answers["seen"])
        ]
    )


_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32())]))


def _spans(removed: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Maximal runs of removed words of each text."""
    edge = np.zeros(len(removed) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], removed[:-1]))
    begins = np.flatnonzero(removed & (~before | edge[:-1]))
    after = np.concatenate((removed[1:], [False]))
    ends = np.flatnonzero(removed & (~after | edge[1:])) + 1
    at = np.searchsorted(begins, offsets)
    within = begins - np.repeat(offsets[:-1], np.diff(at))
    spans = pa.StructArray.from_arrays(
        [pa.array(within, pa.int32()), pa.array(ends - begins, pa.int32())], fields=list(_SPANS.value_type)
    )
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans).cast(_SPANS)


def _kept_texts(texts: pa.ChunkedArray, kept: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[bytes]:
    """Each text's kept words joined by single spaces; bytes.split cuts at ASCII white space only."""
    out = []
    for i, text in enumerate(as_one_array(texts).cast(pa.large_binary())):
        words = text.as_py().split()
        out.append(b" ".join(compress(words, kept[offsets[i] : offsets[i + 1]]) if gone[i] else words))
    return out
