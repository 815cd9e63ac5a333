"""Counting the word pieces of texts without building the pieces.

The greedy split of a word always takes the longest vocabulary piece that
fits next. An automaton finds its length in one pass: the vocabulary's trie,
in which each node also holds a failure link and how many pieces are popped
off when following it. A character that has no edge follows failure links
and adds their counts, so each character costs constant work on average.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm.words import as_one_array

#: Distinct words whose counts a worker remembers; further words are counted anew each time.
REMEMBERED_WORDS = 200_000
_WORD_END = "</w>"
_END_SYMBOL = 256


class PieceCounter:
    """Greedy longest-match piece counts over byte strings, each closed by an end-of-word mark.

    ``pieces`` are sequences of symbols: bytes, and ``_END_SYMBOL`` for the
    end of a word. A word that the vocabulary cannot spell is one unknown piece.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.edges: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.edges[node]:
                    self.edges[node][symbol] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][symbol]
            whole[node] = True
        # Where a node's text ends up after popping its longest pieces, and how many they are.
        self.fail = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        level = [0]
        while level:
            below = []
            for parent in level:
                for symbol, node in self.edges[parent].items():
                    below.append(node)
                    if whole.get(node):
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.fail[parent], self.popped[parent]
                    while at >= 0 and symbol not in self.edges[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.edges[at][symbol], popped
            level = below

    def count(self, word: bytes) -> int:
        """Pieces in the greedy split of ``word``."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = pieces = 0
        for symbol in (*word, _END_SYMBOL):
            while symbol not in edges[node]:
                pieces += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = edges[node][symbol]
        while node > 0:
            pieces += popped[node]
            node = fail[node]
        return pieces if node == 0 else 1


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """Pieces of a tokenizer file whose vocabulary spells bytes as printable characters and marks word ends."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    pieces = []
    for piece in vocabulary:
        body = piece.removesuffix(_WORD_END)
        if body and all(c in spelled for c in body):
            pieces.append(tuple(spelled[c] for c in body) + (_END_SYMBOL,) * (body != piece))
    return pieces


_LOADED: dict[str, tuple[PieceCounter, dict[bytes, int]]] = {}


def _loaded(path: str) -> tuple[PieceCounter, dict[bytes, int]]:
    """The automaton of ``path`` and the words it has counted, kept for the life of the worker."""
    if path not in _LOADED:
        _LOADED[path] = PieceCounter(read_pieces(path)), {}
    return _LOADED[path]


def count_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of words and of word pieces of every document.

    Takes ``doc_id`` and ``text``; returns doc_id, n_words and n_pieces.
    ``vocabulary`` is a tokenizer file present on every machine, by default
    word_bpe_49k.json in the folder named by TOKENIZER_DIR. Words are split
    at ASCII white space and lower-cased. A null or empty text has no pieces.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def count(batches):
        counter, known = _loaded(path)
        for batch in batches:
            words, pieces = [], []
            for text in as_one_array(batch["text"]):
                total, own = 0, text.as_py().lower().encode().split()
                for word in own:
                    n = known.get(word)
                    if n is None:
                        n = counter.count(word)
                        if len(known) < REMEMBERED_WORDS and len(word) < 64:
                            known[word] = n
                    total += n
                words.append(len(own))
                pieces.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                ["doc_id", "n_words", "n_pieces"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_pieces long")
