"""Vector codes, formatted conversations and periodic runs against brute force. All input is made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from smogline.llm import chat_format, periodic_runs, queries, vector_codes
from smogline.llm.words import hash_words

NAN, INF = float("nan"), float("inf")


def quantised(vectors, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry; ``vectors`` are whole numbers by id."""
    ids = sorted(vectors)
    cut = {i: np.array(vectors[i]).reshape(parts, -1) for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def nearest(i, p):
        return min((int(((cut[i][p] - e) ** 2).sum()), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for i in ids:
                own.setdefault(nearest(i, p)[1], []).append(cut[i][p])
            books[p] = [np.sum(own[k], axis=0) // len(own[k]) if k in own else e for k, e in enumerate(books[p])]
    found = {i: [nearest(i, p) for p in range(parts)] for i in ids}
    return {i: ([k for _, k in x], sum(d for d, _ in x)) for i, x in found.items()}, np.array(books)


VECTORS = "label int, vec_id long, embedding array<float>, entries string, error string"


def test_vector_codes_match_brute_force(spark):
    rng = random.Random(3)
    exact = {i: [rng.randint(-9, 9) for _ in range(8)] for i in range(120)}
    exact |= {i: exact[i - 100] for i in range(120, 150)}  # repeated vectors, and many ties
    rows = [(i % 3 or None, i, [(x + 0.5) / 4096 for x in v], "e", None) for i, v in exact.items()]
    odd = [None, [], [None] * 8, [0.1] * 7 + [NAN], [0.1] * 7 + [-INF], [0.1] * 4, [1e30] * 8]
    rows += [(1, -i, v, "e", None) for i, v in enumerate(odd, 1)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(5), 4, 6, 3)
    found = {r.vec_id: r for r in codes.collect()}
    expected, expected_books = quantised(exact, 4, 6, 3)
    assert (books == expected_books).all()
    assert {i: (r.entries, r.error) for i, r in found.items() if i >= 0} == expected
    assert {i: r.entries for i, r in found.items() if i < 0} == {-2: None, -6: None, -7: None}
    for label in (None, 1, 2):
        own = sum(e for i, (_, e) in expected.items() if (i % 3 or None) == label)
        assert {r.label_error for r in found.values() if r.label == label} == {own}


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(None, None, [0.0, 1.0], "", "")], VECTORS)
    assert [tuple(r) for r in vector_codes.compress(one, 2)[0].collect()] == [(None, None, [0, 0], 0, 0)]
    assert vector_codes.compress(one.limit(0))[0].collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(one, 3)


@pytest.mark.parametrize("spread", [2, 40, 100_000])
def test_tree_finds_the_first_of_the_nearest_entries(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (300, 5))
    parts = rng.integers(-spread, spread, (500, 5))
    which, away = vector_codes.find_nearest(vector_codes.build_tree(entries), entries, parts)
    table = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (which == table.argmin(axis=1)).all() and (away == table.min(axis=1)).all()


def tricky_texts(n):
    rng = random.Random(n)
    pieces = ["\\", "</turn>", "<turn ", 'role="user">', "\n", '"', "é😀", " ", "x", "</turn", ">", "\n</turn>\n", '<turn role="assistant">\n']
    return ["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(n)]


def test_written_turns_read_back_as_given():
    texts = tricky_texts(4000)
    turns = list(zip(texts[::2], texts[1::2]))
    written = [chat_format.write_turn(*turn)[0] for turn in turns]
    found = chat_format.parse("".join(written))
    assert [(turn.role, turn.text) for turn in found] == turns
    assert chat_format.write_turn("user", "plain \\ text")[0] == '<turn role="user">\nplain \\ text\n</turn>\n'
    for broken in ("text", '<turn role="user">\n', '<turn role="user">\n<turn \n</turn>\n', '<turn role="user">\na</turn>\n', written[0] + "x"):
        with pytest.raises(ValueError):
            chat_format.parse(broken)


def test_conversation_digests(spark):
    texts = tricky_texts(400)
    rows = [(i % 7 or None, i // 7, ("user", "assistant")[i % 2], text, "other") for i, text in enumerate(texts)]
    rows += [(8, None, None, None, None), (8, 3, "assistant", None, None), (8, 3, "assistant", None, None)]
    schema = "conv_id long, turn long, role string, text string, learned string"
    found = {r.conv_id: r for r in queries.conversation_digests(spark.createDataFrame(rows, schema).repartition(4)).collect()}
    assert len(found) == 8
    for conv_id, row in found.items():
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1]))
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars == sum(len(chat_format.write_turn(r[2] or "", r[3] or "")[0]) for r in own)
    assert queries.conversation_digests(spark.createDataFrame([], schema)).collect() == []


def runs_of(words, least=12):
    """All runs as (start, length, period), by comparing words at every distance."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if i > start and length >= max(least, 2 * period):
                    runs.setdefault((start, length), period)
                start = i + 1
    return sorted(((a, n, q) for (a, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_text(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 60]))) for _ in range(rng.randint(0, 90))]
    for _ in range(rng.randint(0, 2)):
        a = rng.randint(0, len(words))
        stretch = words[a : a + rng.randint(1, 15)]
        words[a:a] = stretch * rng.randint(0, 6) + stretch[: rng.randint(0, 5)]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_periodic_runs_match_brute_force(spark, odd_texts, odd_docs, no_docs):
    rng = random.Random(11)
    texts = odd_texts | {i: periodic_text(rng) for i in range(100, 900)}
    docs = odd_docs.select("doc_id", "text").unionAll(
        spark.createDataFrame([(i, texts[i]) for i in range(100, 900)], "doc_id long, text string")
    )
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert found.keys() == digests.keys() == texts.keys()
    for i, text in texts.items():
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = runs_of(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].text == collapsed(words, runs)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = digests[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
    assert sum(len(r.runs) for r in found.values()) > 300
    assert periodic_runs.collapse_runs(no_docs).collect() == []


@pytest.mark.parametrize("words", [["a"] * 200_000, [str(i % 7_000) for i in range(200_000)]])
def test_one_run_over_a_very_long_text(words):
    runs = periodic_runs.find_runs(hash_words(pa.array([" ".join(words)])))
    assert runs.tolist() == [[0, 200_000, len(set(words))]]
