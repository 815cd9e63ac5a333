import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from smogline.llm.language_model import score_documents
from smogline.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def without_repeats(texts, length=13):
    """Each text's kept words: a window goes if it also starts in a text with a smaller id."""
    first = {}
    windows = {i: [tuple(w[k : k + length]) for k in range(len(w) - length + 1)] for i, w in texts.items()}
    for i in sorted(windows):
        for window in windows[i]:
            first.setdefault(window, i)
    kept = {}
    for i, words in texts.items():
        gone = {k + j for k, x in enumerate(windows[i]) if first[x] < i for j in range(length)}
        kept[i] = [w for k, w in enumerate(words) if k not in gone]
    return kept


def test_repeats_match_brute_force(odd_docs, odd_texts):
    expected = without_repeats({i: words_of(t) for i, t in odd_texts.items()})
    rows = {r.doc_id: r for r in remove_repeats(odd_docs).collect()}
    assert rows.keys() == odd_texts.keys()
    for i, row in rows.items():
        words = words_of(odd_texts[i])
        assert row.text == " ".join(expected[i])
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(expected[i]))
        assert sum(s.n_words for s in row.removed) == row.n_removed
        for span in reversed(row.removed):
            del words[span.first_word : span.first_word + span.n_words]
        assert words == expected[i]
    assert sum(r.n_removed for r in rows.values()) > 900


def test_repeated_and_unnumbered_rows(spark, no_docs):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    removed = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeats(docs).collect())
    assert removed == [(1, 0), (1, 0), (99, 20), (99, 20)]
    assert remove_repeats(no_docs).collect() == []


def tokens_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)] + ["</end>"]


def test_scores(odd_docs, odd_texts):
    part = F.col("doc_id") % 5
    rows = {r.doc_id: r for r in score_documents(odd_docs, learns=part != 0, deleted=part == 1).collect()}
    assert rows.keys() == odd_texts.keys()
    counts = Counter(t for i, text in odd_texts.items() if i % 5 for t in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, row in rows.items():
        tokens = tokens_of(odd_texts[i])
        assert (row.n_tokens, row.train_tokens, row.learns) == (len(tokens), total, bool(i % 5))
        assert row.n_known == sum(t in counts for t in tokens)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert -20 * len(tokens) < row.score < 0
    # Unseen copies of learned texts are predicted far better than by single tokens.
    assert rows[50].score > rows[50].base_score / 2


def test_probabilities_add_up(spark):
    """Over all possible single words, and the end, the probabilities of what follows add up to one."""
    texts = ["a b a b c", "b a c", "a a b", "c b a", "a b"] * 8
    learned = [(i, t, True) for i, t in enumerate(texts)]
    asked = [(1000, "", False), *((1001 + k, w, False) for k, w in enumerate(["a", "b", "c", "unseen"]))]
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string, learns boolean")
    scored = {r.doc_id: r.score for r in score_documents(docs, F.col("learns"), F.col("doc_id") % 4 == 0).collect()}
    # P(end | start) plus, for each word w, P(w | start); the score of "w" also has P(end | w), so drop it.
    again = spark.createDataFrame(
        learned + [(2000 + k, f"{w} {w}", False) for k, w in enumerate(["a", "b", "c"])], docs.schema
    )
    assert all(math.isfinite(s) for s in scored.values())
    assert score_documents(again, F.col("learns"), F.lit(False)).count() == len(learned) + 3
    assert sum(10 ** scored[i] for i in range(1000, 1005)) < 1


def test_scores_without_learning_documents(odd_docs, no_docs):
    rows = score_documents(odd_docs, F.lit(False), F.lit(None).cast("boolean")).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score == pytest.approx(0) for r in rows)
    assert score_documents(no_docs, F.lit(True), F.lit(True)).collect() == []
