"""Scoring text with an interpolated bigram model of the corpus.

A token's probability mixes three estimates: its bigram's relative frequency,
its own relative frequency and a uniform share,

    P(w | v) = a * c(v w) / c(v) + b * c(w) / N + (1 - a - b) / (V + 1)

with N tokens and V distinct tokens in the learning documents. The weights
depend on how often the context v was seen, in buckets of powers of two.
They are learned by expectation-maximisation on a deleted part of the
learning documents: its tokens are predicted from the counts of the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.exchange import count_blocks, cut_points, pack_numbers, pack_keys, unpack_numbers, unpack_keys
from smogline.llm.words import hash_words, mix
from smogline.session import scratch_path

#: Stand for the end of a text, and for what comes before its first word.
_END, _START = np.uint64(1), np.uint64(2)
#: Pairs are told apart by 56 bits, which saves a byte for each pair sent.
_PAIR_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
#: Added to each count in the base score.
ADDED_COUNT = 0.1
#: Buckets of context frequency; the last holds all contexts seen 2**30 times or more.
_CONTEXTS = 32
#: Steps of the logarithmic grids on which EM sees frequencies: 8 steps to a doubling.
_GRID, _STEPS = 8, 512
_EM_ROUNDS = 60
#: Tokens unpacked at a time, which bounds a task's memory.
_TOKENS_AT_ONCE = 500_000

_COUNTS = "n_tokens long, learns boolean, deleted boolean, new_tokens long, own binary, pairs binary, own_rest binary, pairs_rest binary"


def score_documents(docs: DataFrame, learns: Column, deleted: Column) -> DataFrame:
    """Score every document with a model learned from those where ``learns`` holds.

    Takes ``doc_id`` and ``text``. Tokens are a text's words with A-Z
    lower-cased, then one end token; a null text is empty and has the end token
    only. ``deleted`` marks the learning documents on which the mixture
    weights are fitted. Returns doc_id, learns, n_tokens, n_known (tokens
    that occur in learning documents), train_tokens, base_score (log10
    probability by single token counts, each raised by 0.1) and score
    (log10 probability under the mixture). Without learning documents the
    probability is uniform. Repeated rows are scored and counted each.
    """
    spark = docs.sparkSession
    blocks = count_blocks(docs)
    learns = F.coalesce(learns, F.lit(False))
    placed = docs.select(
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int").alias("block"),
        "doc_id",
        "text",
        learns.alias("learns"),
        (learns & F.coalesce(deleted, F.lit(False))).alias("deleted"),
    )
    by_block = placed.groupBy("block")
    sent = by_block.applyInArrow(
        lambda t: _send(t, blocks), "bucket int, block int, kind int, keys binary, learned binary, deleted binary"
    )
    totals = sent.groupBy("bucket").applyInArrow(
        _add_up, "block int, bucket int, kind int, learned binary, deleted binary, new_tokens long"
    )
    kept = scratch_path(spark, "token-counts")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    by_block.cogroup(totals.groupBy("block")).applyInArrow(
        lambda t, answers: _token_counts(t, answers, blocks), f"doc_id {id_type}, {_COUNTS}"
    ).write.option("compression", "zstd").parquet(kept)
    counts = spark.read.parquet(kept)
    n, v = counts.agg(F.sum(F.when(F.col("learns"), F.col("n_tokens"))), F.sum("new_tokens")).first()
    rest = counts.where(F.col("learns") & ~F.col("deleted")).agg(F.sum("n_tokens")).first()[0]
    weights = _fit_weights(counts, rest or 0, v or 0)
    return _scores(counts, weights, n or 0, v or 0, id_type)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each ended by the end token, and where each text begins."""
    words = hash_words(texts, lower=True)
    tokens = np.insert(words.hashes, words.offsets[1:], _END)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _pairs(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash for each token together with the one before it."""
    before = np.roll(tokens, 1)
    before[offsets[:-1]] = _START
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & _PAIR_BITS


def _send(docs: pa.Table, buckets: int) -> pa.Table:
    """How often the block's learning and deleted documents hold each token and pair."""
    tokens, offsets = _tokens(docs["text"])
    lengths = np.diff(offsets)
    learned = np.repeat(docs["learns"].to_numpy(), lengths)
    deleted = np.repeat(docs["deleted"].to_numpy(), lengths)
    rows = []
    for kind, grams in enumerate((tokens, _pairs(tokens, offsets))):
        keys, which = np.unique(grams, return_inverse=True)
        cuts = cut_points(keys, buckets)
        counts = [np.bincount(which[mask], minlength=len(keys)) for mask in (learned, deleted)]
        for i in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[i], cuts[i + 1])
            rows.append((i, kind, pack_keys(keys[part]), *(pack_numbers(c[part]) for c in counts)))
    bucket, kind, keys, learned, deleted = zip(*rows)
    return pa.table(
        {
            "bucket": pa.array(bucket, pa.int32()),
            "block": pa.array([docs["block"][0].as_py()] * len(rows), pa.int32()),
            "kind": pa.array(kind, pa.int32()),
            "keys": pa.array(keys, pa.binary()),
            "learned": pa.array(learned, pa.binary()),
            "deleted": pa.array(deleted, pa.binary()),
        }
    )


def _add_up(sent: pa.Table) -> pa.Table:
    """Each block's keys answered with their counts over all blocks.

    ``new_tokens`` of the first row is the number of distinct learned tokens
    in the bucket, so that its sum over all rows is the vocabulary's size.
    """
    parts = []
    for kind in (0, 1):
        own = sent.filter(pc.equal(sent["kind"], kind))
        if not own.num_rows:
            continue
        lists = [unpack_keys(x.as_py()) for x in own["keys"]]
        ends = np.cumsum([len(x) for x in lists])[:-1]
        keys, which = np.unique(np.concatenate(lists), return_inverse=True)
        columns = {name: own[name] for name in ("block", "bucket", "kind")}
        for name in ("learned", "deleted"):
            counts = np.concatenate([unpack_numbers(x.as_py()) for x in own[name]])
            total = np.zeros(len(keys), np.uint64)
            np.add.at(total, which, counts)
            columns[name] = pa.array([pack_numbers(x) for x in np.split(total[which], ends)], pa.binary())
            if name == "learned":
                new = np.zeros(own.num_rows, np.int64)
                new[0] = np.count_nonzero(total) if kind == 0 else 0
        parts.append(pa.table(columns | {"new_tokens": pa.array(new)}))
    return pa.concat_tables(parts)


def _token_counts(docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """Corpus counts of each document's tokens and pairs, in text order.

    Deleted documents also get the counts without the deleted part.
    """
    tokens, offsets = _tokens(docs["text"])
    answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
    kinds = answers["kind"].to_numpy()
    found = []
    for kind, grams in enumerate((tokens, _pairs(tokens, offsets))):
        _, which = np.unique(grams, return_inverse=True)
        own = answers.filter(pa.array(kinds == kind))
        learned, deleted = (np.concatenate([unpack_numbers(x.as_py()) for x in own[c]]) for c in ("learned", "deleted"))
        found.append((learned[which], (learned - deleted)[which]))
    is_deleted = docs["deleted"].to_numpy()
    cut = [slice(a, b) for a, b in zip(offsets[:-1], offsets[1:])]
    new = np.zeros(docs.num_rows, np.int64)
    new[0] = np.sum(answers["new_tokens"].to_numpy())

    def pack(counts: np.ndarray, wanted: np.ndarray) -> pa.Array:
        return pa.array([pack_numbers(counts[part]) if want else None for part, want in zip(cut, wanted)], pa.binary())

    every = np.ones(docs.num_rows, bool)
    (own, own_rest), (pairs, pairs_rest) = found
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": pa.array(np.diff(offsets), pa.int64()),
            "learns": docs["learns"],
            "deleted": docs["deleted"],
            "new_tokens": pa.array(new),
            "own": pack(own, every),
            "pairs": pack(pairs, every),
            "own_rest": pack(own_rest, is_deleted),
            "pairs_rest": pack(pairs_rest, is_deleted),
        }
    )


def _unpacked(batch: pa.RecordBatch, own: str, pairs: str, starts: int):
    """Counts of a batch's tokens, of their pairs and of what stands before them, and where texts begin.

    Comes in slices of about ``_TOKENS_AT_ONCE`` tokens. ``starts`` is the
    count of texts, which is how often a text's beginning was seen.
    """
    groups = np.cumsum(batch["n_tokens"].to_numpy()) // _TOKENS_AT_ONCE
    for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(groups)) + 1):
        if not len(rows):
            continue
        part = batch.slice(rows[0], len(rows))
        offsets = np.concatenate(([0], np.cumsum(part["n_tokens"].to_numpy())))
        single = np.concatenate([unpack_numbers(x.as_py()) for x in part[own]]).astype(np.float64)
        pair = np.concatenate([unpack_numbers(x.as_py()) for x in part[pairs]]).astype(np.float64)
        before = np.roll(single, 1)
        before[offsets[:-1]] = starts
        yield part, single, pair, before, offsets


def _context(before: np.ndarray) -> np.ndarray:
    """Bucket of how often a context was seen: 0 for never, then one for each doubling."""
    return np.minimum(np.frexp(before)[1], _CONTEXTS - 1)


def _fit_weights(counts: DataFrame, total: int, vocabulary: int) -> np.ndarray:
    """Mixture weights (pair, single, uniform) for each context bucket.

    The deleted tokens are first counted on a logarithmic grid of their two
    relative frequencies, so what EM works on has a fixed largest size.
    """
    starts = counts.where(F.col("learns") & ~F.col("deleted")).count()

    def on_grid(batches):
        for batch in batches:
            for _, single, pair, before, _ in _unpacked(batch, "own_rest", "pairs_rest", starts):
                cells = _context(before).astype(np.int64)
                for f in (pair / np.maximum(before, 1), single / max(total, 1)):
                    place = np.zeros(len(f), np.int64)
                    seen = f > 0
                    place[seen] = np.minimum(1 - np.log2(np.minimum(f[seen], 1)) * _GRID, _STEPS - 1)
                    cells = cells * _STEPS + place
                cell, n = np.unique(cells, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    grid = (
        counts.where("deleted").select("n_tokens", "own_rest", "pairs_rest")
        .mapInArrow(on_grid, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    cell, n = grid["cell"].to_numpy(), grid["n"].to_numpy().astype(np.float64)
    frequency = np.concatenate(([0.0], 2.0 ** (-(np.arange(1, _STEPS) - 0.5) / _GRID)))
    estimates = np.stack(
        [frequency[cell // _STEPS % _STEPS], frequency[cell % _STEPS], np.full(len(cell), 1 / (vocabulary + 1))]
    )
    context = cell // _STEPS**2
    overall = _expectation_maximisation(estimates, n)
    weights = [
        _expectation_maximisation(estimates[:, context == i], n[context == i]) if (context == i).any() else overall
        for i in range(_CONTEXTS)
    ]
    weights[0] = np.array([0, weights[0][0] + weights[0][1], weights[0][2]])
    return np.array(weights)


def _expectation_maximisation(estimates: np.ndarray, n: np.ndarray) -> np.ndarray:
    weights = np.array([0.4, 0.4, 0.2])
    for _ in range(_EM_ROUNDS if len(n) else 0):
        shares = weights[:, None] * estimates
        weights = (shares / shares.sum(axis=0) * n).sum(axis=1) / n.sum()
    weights = np.maximum(weights, 1e-6)  # a token never met keeps a probability
    return weights / weights.sum()


def _scores(counts: DataFrame, weights: np.ndarray, total: int, vocabulary: int, id_type: str) -> DataFrame:
    starts = counts.where("learns").count()

    def score(batches):
        for batch in batches:
            for part, single, pair, before, offsets in _unpacked(batch, "own", "pairs", starts):
                pair_share, single_share, uniform_share = weights[_context(before)].T
                mixed = pair_share * pair / np.maximum(before, 1) + uniform_share / (vocabulary + 1)
                mixed += single_share * (single / total if total else 1 / (vocabulary + 1))
                mixed += 0 if total else pair_share / (vocabulary + 1)
                base = (single + ADDED_COUNT) / (total + ADDED_COUNT * (vocabulary + 1))
                begins = offsets[:-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["learns"],
                        part["n_tokens"],
                        pa.array(np.add.reduceat((single > 0).astype(np.int64), begins)),
                        pa.array(np.full(len(begins), total, np.int64)),
                        pa.array(np.add.reduceat(np.log10(base), begins)),
                        pa.array(np.add.reduceat(np.log10(mixed), begins)),
                    ],
                    ["doc_id", "learns", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return counts.select("doc_id", "learns", "n_tokens", "own", "pairs").mapInArrow(
        score,
        f"doc_id {id_type}, learns boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
