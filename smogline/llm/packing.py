"""Packing documents into training sequences next to related ones.

Documents are dealt into shards of about equal size by min-hashes of their
terms, in which rare terms weigh more, so that related documents mostly share a
shard; a group larger than a shard is split. Each shard has an inverted
index of its documents with BM25 weights, for which terms are counted in the
whole corpus, and all terms that two documents share count. A seed document starts a sequence; while there is room, the index
returns the unused neighbour that scores best for the document placed last, and
a document that exceeds the room goes on in the next sequence. So all sequences
are full but for the shard's last tokens, which are cut into sequences whose
lengths are powers of two.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogline.llm.words import as_one_array, mix
from smogline.session import scratch_path

SEQUENCE_TOKENS = 2048
#: Id that closes each document.
END_ID = 1
#: Tokens in a shard, about 12 MB of text, which bounds the index and the memory of its task.
SHARD_TOKENS = 5_000_000
#: Documents in a shard when they are short. All of a shard's documents are compared with each other.
_SHARD_DOCUMENTS = 7_000
#: Documents sampled to cut the corpus into shards: for each shard, and at most.
_SAMPLED_PER_SHARD, _MOST_SAMPLED = 500, 200_000
#: Token ids are told apart by their lowest 16 bits when documents are compared.
_TERMS = 1 << 16
#: Min-hashes that place a document, the bits kept of each, and random bits that split large groups.
_HASHES, _HASH_BITS, _RANDOM_BITS = 3, 12, 16
#: The usual BM25 settings.
_K1, _B = 1.2, 0.75
#: Terms that at least one in so many documents holds have a weight for every document, the others a list.
_COMMON = 16
#: Documents that are compared with all others together, and scores kept for later.
_TOGETHER, _SCORES_KEPT = 128, 20_000_000
#: Bytes of text that are encoded together.
_ENCODED_BYTES = 16_000_000
#: Splits text before byte pairs are merged, as the vocabulary was built.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = (
    "doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
#: Has an id of its own wherever a text spells it out.
_END_OF_TEXT = "<|endoftext|>"
#: Longer runs of white space are too much for the usual encoder.
_LONG_TEXT = 100_000
_LONG_BLANK = re.compile(rf"\s{{{_LONG_TEXT}}}")
_ENCODERS: dict[str, tiktoken.Encoding] = {}


def _encoder(path: str) -> tiktoken.Encoding:
    if path not in _ENCODERS:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _ENCODERS[path] = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})
    return _ENCODERS[path]


def _encode_part(text: str, ranks: str) -> list[int]:
    if len(text) >= _LONG_TEXT and _LONG_BLANK.search(text):
        # Slower, but with the same ids; its vocabulary lies beside the ranks.
        return Tokenizer.from_file(ranks.removesuffix(".tiktoken") + ".json").encode(text, add_special_tokens=False).ids
    return _encoder(ranks).encode(text, allowed_special="all")


def _encode(texts: pa.Array, ranks: str) -> Iterator[np.ndarray]:
    """The token ids of each text, for some megabytes of texts at a time.

    No token goes on from a word into the white space behind it. So texts are cut there, and parts that occur often are encoded once.
    """
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes), 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + _ENCODED_BYTES, side="right")))
        yield from _encode_together(b"".join(texts[first:after].to_pylist()), sizes[first:after], ranks)
        first = after


def _ends_word(data: np.ndarray) -> np.ndarray:
    """Where ASCII or a letter of two bytes ends that is no white space; other letters are left out."""
    word = (data > 0x20) & (data < 0x7F)
    word[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return word


def _encode_together(joined: bytes, sizes: np.ndarray, ranks: str) -> Iterator[np.ndarray]:
    data, bounds = np.frombuffer(joined, np.uint8), np.concatenate(([0], np.cumsum(sizes)))
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = _ends_word(data)[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    begins[bounds] = True
    cuts = np.flatnonzero(begins)
    parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(joined)])
    distinct = parts.dictionary_encode()
    known, lengths = _encode_parts(distinct.dictionary, ranks)
    which = distinct.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(lengths[which])))
    ids = known[np.repeat((np.cumsum(lengths) - lengths)[which] - ends[:-1], lengths[which]) + np.arange(ends[-1])]
    limits = ends[np.searchsorted(cuts, bounds)]
    for a, b in zip(limits[:-1], limits[1:]):
        yield ids[a:b]


def _encode_parts(parts: pa.Array, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all parts, and how many each has.

    Parts from a blank to the end of a word are encoded as one text, as no token reaches over two of them.
    """
    if not len(parts):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    bounds = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1]
    data = np.frombuffer(parts.buffers()[2], np.uint8)[: bounds[-1]]
    first = data[bounds[:-1]]
    whole = ((first == 0x20) | (first == 0x0A)) & _ends_word(data)[bounds[1:] - 1] & (np.diff(bounds) < _LONG_TEXT)
    order = np.concatenate((np.flatnonzero(whole), np.flatnonzero(~whole)))
    text = b"".join(parts.filter(pa.array(whole)).to_pylist()).decode()
    ids = _encoder(ranks).encode_to_numpy(text, allowed_special="all")
    ends = np.cumsum(_token_bytes(ranks)[ids])
    counts = np.diff(np.searchsorted(ends, np.cumsum(np.diff(bounds)[whole]), side="right"), prepend=0)
    others = [_encode_part(part.decode(), ranks) for part in parts.filter(pa.array(~whole)).to_pylist()]
    lengths = np.zeros(len(parts), np.int64)
    lengths[order] = np.concatenate((counts, np.array([len(x) for x in others], np.int64)))
    ids = np.concatenate([ids, *(np.array(x, np.uint32) for x in others)])
    # Back into the order of the parts.
    begins = np.zeros(len(parts), np.int64)
    begins[order] = np.cumsum(lengths[order]) - lengths[order]
    return ids[np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(len(ids))], lengths


@cache
def _token_bytes(ranks: str) -> np.ndarray:
    encoder = _encoder(ranks)
    return np.array([len(encoder.decode_single_token_bytes(i)) for i in range(encoder.n_vocab)])


@dataclass
class TermCounts:
    """How many documents and tokens a corpus has, and how many documents hold each term."""

    documents: int
    tokens: int
    found_in: np.ndarray

    @property
    def rarity(self) -> np.ndarray:
        return np.log1p((self.documents - self.found_in + 0.5) / (self.found_in + 0.5)).astype(np.float32)


def count_terms(documents: list[np.ndarray]) -> TermCounts:
    found_in, last = np.zeros(_TERMS, np.int64), np.zeros(_TERMS, np.int64)
    places = np.arange(max(map(len, documents), default=0))
    for ids in documents:
        terms, place = ids.astype(np.uint16), places[: len(ids)]
        last[terms] = place
        found_in[terms[last[terms] == place]] += 1
    return TermCounts(len(documents), sum(map(len, documents)), found_in)


class LexicalIndex:
    """An inverted index over token ids that finds the best unused document for another one."""

    def __init__(self, documents: list[np.ndarray], corpus: TermCounts):
        n = len(documents)
        lengths = np.array([len(d) for d in documents], np.float32)
        terms, counts, sizes = [], [], []
        for ids in documents:
            ranked = np.sort(ids.astype(np.uint16), kind="stable")
            first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
            terms.append(ranked[first])
            counts.append(np.diff(np.append(first, len(ranked))))
            sizes.append(len(first))
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        self.terms = np.concatenate(terms)
        count = np.concatenate(counts).astype(np.float32)
        owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
        found_in = np.bincount(self.terms, minlength=_TERMS)
        self.rarity = corpus.rarity
        norm = _K1 * (1 - _B + _B * lengths / np.float32(corpus.tokens / corpus.documents))
        weight = self.rarity[self.terms] * count * (_K1 + 1) / (count + norm[owner])
        order = np.argsort(self.terms, kind="stable")
        self.owners, self.weights = owner[order], weight[order]
        self.lists = np.concatenate(([0], np.cumsum(found_in)))
        self.unused = np.ones(n, np.float32)
        common = np.flatnonzero(_COMMON * found_in >= max(n, 2 * _COMMON))
        common = common[common != END_ID]
        self.row = np.full(_TERMS, -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), n), np.float32)
        for row, term in enumerate(common):
            held = slice(self.lists[term], self.lists[term + 1])
            self.table[row, self.owners[held]] = self.weights[held]

        # Scores compared ahead, of documents that are likely next, and which unused documents have none yet.
        shared = (found_in[self.terms] > 1) & (self.terms != END_ID)
        self.linked = np.bincount(owner, shared, n) > 0
        self.ahead, self.missing = {}, self.linked.astype(np.float32)
        self.last = np.zeros(n, np.float32)

    def scores(self, documents: np.ndarray) -> np.ndarray:
        """The score of every document for all terms that each of ``documents`` shares with others."""
        n = len(self.unused)
        wanted, sums = np.zeros((len(documents), len(self.table)), np.float32), []
        for query, document in zip(wanted, documents):
            terms = self.terms[self.bounds[document] : self.bounds[document + 1]].astype(np.int64)
            rows = self.row[terms]
            query[rows[rows >= 0]] = 1
            # The token that ends every document says nothing about any.
            rare = terms[(rows < 0) & (self.lists[terms + 1] - self.lists[terms] > 1) & (terms != END_ID)]
            parts = [slice(a, b) for a, b in zip(self.lists[rare].tolist(), self.lists[rare + 1].tolist())]
            sums.append(np.bincount(np.concatenate([self.owners[p] for p in parts]), np.concatenate([self.weights[p] for p in parts]), n) if parts else 0)
        scores = wanted @ self.table
        for row, more in zip(scores, sums):
            row += more
        return scores

    def nearest_unused(self, document: int) -> int | None:
        """The unused document with the best score for all terms that ``document`` shares with others."""
        if not self.linked[document]:
            return None
        if document not in self.ahead:
            self._compare_ahead(document)
        self.last = self.ahead.pop(document) * self.unused
        nearest = int(self.last.argmax())
        return nearest if self.last[nearest] > 0 else None

    def _compare_ahead(self, document: int) -> None:
        """Compare ``document`` with all, and with it those that are nearest to the last one, as many together cost less."""
        if (len(self.ahead) + _TOGETHER) * len(self.unused) > _SCORES_KEPT:
            self.ahead.clear()
            self.missing = self.unused * self.linked
        self.missing[document] = 0
        likely = self.missing * (1 + self.last)
        if len(likely) > _TOGETHER:
            nearest = np.argpartition(-likely, _TOGETHER)[:_TOGETHER]
        else:
            nearest = np.arange(len(likely))
        block = np.append(nearest[likely[nearest] > 0], document)
        self.missing[block] = 0
        for i, scores in zip(block.tolist(), self.scores(block)):
            self.ahead[i] = scores.copy()


def arrange(documents: list[np.ndarray], corpus: TermCounts | None = None) -> list[int]:
    """An order of the documents in which each is followed by its best unused neighbour.

    ``corpus`` tells how rare terms are, by default among ``documents`` alone. Equal
    documents follow each other; no search is needed for them.
    """
    copies: dict[bytes, list[int]] = {}
    for i, ids in enumerate(documents):
        copies.setdefault(ids.tobytes(), []).append(i)
    groups = list(copies.values())
    if len(groups) < len(documents):
        return [i for group in arrange([documents[g[0]] for g in groups], corpus or count_terms(documents)) for i in groups[group]]
    index, order, seed = LexicalIndex(documents, corpus or count_terms(documents)), [], 0
    current = None
    while len(order) < len(documents):
        if current is not None:
            current = index.nearest_unused(current)
        if current is None:
            while not index.unused[seed]:
                seed += 1
            current = seed
        index.unused[current] = 0
        order.append(current)
    return order


def sequence_bounds(total: int, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where sequences begin and end that hold ``total`` tokens without padding."""
    rest = total % size
    tail = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.concatenate(([0], np.cumsum([size] * (total // size) + tail))).astype(np.int64)


def pack_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of all documents, cut into pieces that fill sequences of ``SEQUENCE_TOKENS``.

    Takes ``doc_id`` and ``text``. ``ranks`` is a file of byte-pair ranks present
    on every machine, by default byte_bpe_50k.tiktoken in the folder named by
    TOKENIZER_DIR. Returns a row per piece: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset (its place in the
    sequence) and ids (32-bit little-endian). A null text is empty and consists of
    the end id. Repeated rows are documents of their own.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    path = scratch_path(spark, "tokens")
    docs.select("doc_id", F.xxhash64("doc_id").alias("id_hash"), "text").mapInArrow(
        lambda batches: _tokenise(batches, ranks), f"doc_id {kind}, id_hash long, length long, ids binary"
    ).write.parquet(path)
    tokens = spark.read.parquet(path)
    corpus = _count_corpus(tokens)
    size = F.greatest("length", F.lit(SHARD_TOKENS // _SHARD_DOCUMENTS))
    shards = max(1, -(-(tokens.agg(F.sum(size)).first()[0] or 0) // SHARD_TOKENS))
    places, shares = _sample_places(tokens, corpus, shards)

    def deal(batches):
        for batch in batches:
            share = np.interp(_places(batch, corpus.rarity), places, shares)
            shard = pa.array(np.minimum(share * shards, shards - 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([shard, batch["doc_id"], batch["length"], batch["ids"]], ["shard", "doc_id", "length", "ids"])

    dealt = tokens.mapInArrow(deal, f"shard int, doc_id {kind}, length long, ids binary")
    return dealt.groupBy("shard").applyInArrow(lambda shard: _pack(shard, corpus), _PIECES.format(kind))


def _tokenise(batches, ranks: str):
    """The token ids of every text, in two bytes each if the vocabulary allows."""
    encoder = _encoder(ranks)
    kind = "<u2" if encoder.n_vocab <= 1 << 16 else "<u4"
    for batch in batches:
        lengths, packed = [], []
        for ids in _encode(as_one_array(batch["text"]), ranks):
            lengths.append(len(ids) + 1)
            packed.append(np.append(ids, END_ID).astype(kind).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["id_hash"], pa.array(lengths, pa.int64()), pa.array(packed, pa.binary())],
            ["doc_id", "id_hash", "length", "ids"],
        )


def _read_ids(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """The token ids of each row that :func:`_tokenise` made."""
    return [
        np.frombuffer(ids, "<u2" if len(ids) == 2 * length else "<u4")
        for ids, length in zip(rows["ids"].to_pylist(), rows["length"].to_pylist())
    ]


def _count_corpus(tokens: DataFrame) -> TermCounts:
    def count(batches):
        found_in = np.zeros(_TERMS, np.int64)
        for batch in batches:
            found_in += count_terms(_read_ids(batch)).found_in
        terms = np.flatnonzero(found_in)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found_in[terms])], ["term", "found_in"])

    documents, total = tokens.agg(F.count(F.lit(1)), F.sum("length")).first()
    found_in = np.zeros(_TERMS, np.int64)
    counted = tokens.select("length", "ids").mapInArrow(count, "term long, found_in long")
    for term, n in counted.groupBy("term").agg(F.sum("found_in")).collect():
        found_in[term] = n
    return TermCounts(documents, total or 0, found_in)


def _places(rows: pa.RecordBatch, rarity: np.ndarray) -> np.ndarray:
    """A number for each document that is close for those that share rare terms.

    Its highest bits come from min-hashes that pick a term with a chance in
    proportion to its rarity, the lowest from the document's id.
    """
    documents = _read_ids(rows)
    if not documents:
        return np.empty(0, np.int64)
    terms = np.concatenate(documents).astype(np.uint16)
    begins = np.cumsum([0] + [len(d) for d in documents[:-1]])
    place = np.zeros(len(documents), np.uint64)
    for seed in range(_HASHES):
        draws = -np.log(np.random.default_rng(seed).uniform(1e-12, 1, _TERMS)) / np.maximum(rarity, 1e-6)
        least = np.minimum.reduceat(draws.astype(np.float32)[terms], begins)
        place = place << np.uint64(_HASH_BITS) | mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(64 - _HASH_BITS)
    random = rows["id_hash"].to_numpy().view(np.uint64) >> np.uint64(64 - _RANDOM_BITS)
    return (place << np.uint64(_RANDOM_BITS) | random).astype(np.int64)


def _sample_places(tokens: DataFrame, corpus: TermCounts, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of sampled documents in order, and the share of all tokens up to each."""
    ends = np.array([0, 1 << _HASHES * _HASH_BITS + _RANDOM_BITS]), np.array([0.0, 1.0])
    if shards == 1:
        return ends
    rarity = corpus.rarity

    def place(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch, rarity)), batch["length"]], ["place", "length"])

    share = min(1.0, min(_SAMPLED_PER_SHARD * shards, _MOST_SAMPLED) / corpus.documents)
    chosen = F.pmod(F.xxhash64("id_hash", "length"), F.lit(1 << 30)) <= int(share * (1 << 30))
    sample = tokens.where(chosen).mapInArrow(place, "place long, length long").toArrow().sort_by("place")
    if not len(sample):
        return ends
    lengths = np.maximum(sample["length"].to_numpy(), SHARD_TOKENS // _SHARD_DOCUMENTS)
    return sample["place"].to_numpy(), (np.cumsum(lengths) - lengths / 2) / lengths.sum()


def _pack(shard: pa.Table, corpus: TermCounts) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    documents = _read_ids(shard)
    order = np.array(arrange(documents, corpus))
    sizes = np.array([len(d) for d in documents], np.int64)
    begins = np.concatenate(([0], np.cumsum(sizes[order])))
    sequences = sequence_bounds(int(begins[-1]))
    cuts = np.union1d(begins, sequences)
    starts, lengths = cuts[:-1], np.diff(cuts)
    at = np.searchsorted(begins, starts, side="right") - 1
    sequence = np.searchsorted(sequences, starts, side="right") - 1
    ids = np.concatenate([documents[i] for i in order]).astype("<u4")
    number = shard["shard"][0].as_py() << 40
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(pa.array(order[at])),
            "start": pa.array(starts - begins[at]),
            "length": pa.array(lengths),
            "doc_tokens": pa.array(sizes[order[at]]),
            "sequence_id": pa.array(number + sequence),
            "offset": pa.array(starts - sequences[sequence]),
            "ids": pa.array([ids[a : a + n].tobytes() for a, n in zip(starts, lengths)], pa.binary()),
        }
    )
