import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from smogline.llm import main_text, near_duplicates, packing, warc, wordpieces


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def links_of(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    return {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}


def classes_of(links):
    """The smallest id that each one is linked to, directly or through others."""
    classes = {}
    for i in sorted(links):
        todo = [] if i in classes else [i]
        while todo:
            j = todo.pop()
            if j not in classes:
                classes[j] = i
                todo += links[j]
    return classes


def test_near_duplicates_match_brute_force(odd_docs, odd_texts, no_docs):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(odd_docs).collect()}
    links = links_of(odd_texts)
    assert {i: r.n_links for i, r in rows.items()} == {i: len(x) for i, x in links.items()}
    assert {i: r.class_id for i, r in rows.items()} == classes_of(links)
    assert {rows[i].class_id for i in range(50, 55)} == {50}
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in rows if rows[i].class_id == i)
    assert near_duplicates.near_duplicates(no_docs).collect() == []


def test_large_group_of_near_copies(spark):
    """Made-up copies of one text, each with some other words; more than are compared in one go."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(700):
        words = base.copy()
        for at in rng.integers(0, 120, rng.integers(0, 4)):
            words[at] = f"other{rng.integers(1000)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    links = links_of(texts)
    found = sum(r.n_links for r in rows.values()) / sum(map(len, links.values()))
    assert 0.97 < found <= 1 and all(r.n_links <= len(links[i]) for i, r in rows.items())
    classes = classes_of(links)
    assert sum(r.class_id == classes[i] for i, r in rows.items()) >= 695


def test_repeated_and_unnumbered_copies(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (None, "other"), (5, text)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in near_duplicates.near_duplicates(docs).collect())
    assert rows == [(0, 0, 0), (0, 5, 3), (5, 5, 3), (7, 5, 3), (7, 5, 3)]
    assert sorted(r.doc_id or 0 for r in near_duplicates.keep_one_of_each(docs).collect()) == [0, 5]


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages, some with equal payloads."""
    big, small = "<p>é" + "x" * 1000, "<p>y"
    rows = [(1, "http://a", big), (2, None, big), (9, "http://c\r\nx: y", big), (3, "d", small), (4, "e", small), (5, "f", None), (6, "g", ""), (None, "h", "z\r\n\r\nWARC/1.1")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_round_trip(spark, pages, tmp_path):
    path = f"file:{tmp_path}/archives"
    warc.archive_pages(pages, path)
    rows = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert len(rows) == 8 and {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert rows[1].payload_digest == rows[9].payload_digest and {rows[i].payload_bytes for i in (1, 2, 9)} == {1005}
    assert rows[5].payload_digest == rows[6].payload_digest == "da39a3ee5e6b4b0d3255bfef95601890afd80709"
    records = spark.read.format("warc").load(path)
    only = records.where("record_type = 'revisit'")
    assert "record_type" in only._jdf.queryExecution().executedPlan().toString() and only.count() == 2
    assert records.where("record_id = 'urn:page:3'").first().payload == b"<p>y"
    heads = spark.read.format("warc").schema("target_uri string").load(path)
    assert {r[0] for r in heads.collect()} == {"http://a", None, "http://cx: y", "d", "e", "f", "g", "h"}
    warc.archive_pages(pages.limit(0), path + "-none")
    assert warc.read_pages(spark, path + "-none").count() == 0


def test_other_archives(spark, tmp_path):
    """Records as other programs write them: plain, or compressed without lengths."""
    import gzip

    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record % 1 + record % 2)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record % 3) + gzip.compress(record % 4))
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert sorted(r.record_id for r in rows) == [f"urn:x:{i}" for i in range(1, 5)]
    assert {(r.record_type, r.payload_bytes, r.payload) for r in rows} == {("resource", 5, b"ab\r\nc")}


def test_blocks_of_pages_that_leave_tags_out():
    texts = lambda html: [b.text for b in main_text.read_blocks(html)]
    assert texts("<head><title>T</title><meta charset=x><p>a") == texts("<head><title>T</title>a") == ["a"]
    assert texts("<head><noscript><style>x</style></noscript></head><body>a<p>b") == ["a", "b"]
    assert texts("<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn></math> <noscript>n</noscript><object>o</object>") == ["if x=2 no"]
    deep = main_text.read_blocks("<div>" * 50_000 + "<a>x</a>" + "</div></p>" * 50_000 + "y")
    assert [(b.text, b.linked) for b in deep] == [("x", 1.0), ("y", 0.0)]


def test_packing_any_text(spark):
    """Made-up texts that byte-pair encoders trip over."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b<|endoftext|>", "x" + " " * 1_000_000 + "y", "\n" * 800_000] + [""] * 3
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for i, text in enumerate(texts):
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert b"".join(ids for _, ids in own) == np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()


def test_many_short_documents_take_little_time():
    documents = [np.array([packing.END_ID], np.uint16)] * 40_000 + [np.array([i % 9_000 + 5, packing.END_ID], np.uint16) for i in range(30_000)]
    start = time.process_time()
    assert sorted(packing.arrange(documents)) == list(range(70_000))
    assert time.process_time() - start < 10


def test_packing_holds_every_token_once(spark, odd_docs, odd_texts, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd_docs).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in odd_texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i])
        assert b"".join(x[1] for x in own) == np.array(ids, "<u4").tobytes() and own[0][2] == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack_documents(no_docs).collect() == []


def test_neighbours_follow_their_seed():
    topics = [np.arange(50) + 100 * (i % 3) for i in range(12)]
    order = packing.arrange([t.astype(np.uint32) for t in topics])
    assert sorted(order) == list(range(12))
    assert [i % 3 for i in order] == [0] * 4 + [1] * 4 + [2] * 4


def test_nearest_document_by_all_shared_terms():
    """Two documents share the twelve rarest terms of the first, a third shares very many others with it."""
    first = np.arange(2, 300)
    few, many = np.append(np.arange(2, 14), np.arange(1000, 1286)), np.append(np.arange(14, 300), np.arange(2000, 2012))
    others = [np.append(np.arange(14, 100), np.arange(3000 + 300 * i, 3200 + 300 * i)) for i in range(5)]
    assert packing.arrange([d.astype(np.uint16) for d in [first, few, *others, many]])[:2] == [0, 7]


def test_order_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(2)
    documents = [np.append(rng.zipf(1.3, rng.integers(1, 200)) % 3000 + 2, packing.END_ID).astype(np.uint16) for _ in range(400)]
    corpus = packing.count_terms(documents)
    average = corpus.tokens / corpus.documents
    weights = np.zeros((400, 3002))
    for row, ids in zip(weights, documents):
        terms, n = np.unique(ids, return_counts=True)
        row[terms] = corpus.rarity[terms] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(ids) / average))
    weights[:, packing.END_ID] = 0
    scores = (weights > 0).astype(float) @ weights.T
    monkeypatch.setattr(packing, "_SCORES_KEPT", 100_000)
    order, unused = packing.arrange(documents), np.ones(400, bool)
    for document, following in zip(order, order[1:]):
        unused[document] = False
        best = (scores[document] * unused).max()
        assert best == 0 or scores[document, following] > best * 0.99999


def test_frequent_words_are_encoded_once(monkeypatch):
    """Made-up texts with many kinds of white space, encoded as they would be one by one."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    odd = ["a  b", "é\u00a0 ü\n 's  ", "", " ", "\n", "a <|endoftext|> b<|endoftext|>  c", "1\t 3\r\n4", "\u65e5\u672c \u3000 x", "\x1c a\x85 b"]
    texts, encoded = odd + ["the same words again and again " * 20_000], []
    one_by_one = [packing._encoder(ranks).encode(t, allowed_special="all") for t in texts]
    encoder = packing._encoder(ranks)

    class Counting:
        def __getattr__(self, name):
            return getattr(encoder, name)

        def encode(self, text, **options):
            encoded.append(len(text))
            return encoder.encode(text, **options)

        def encode_to_numpy(self, text, **options):
            encoded.append(len(text))
            return encoder.encode_to_numpy(text, **options)

    monkeypatch.setitem(packing._ENCODERS, ranks, Counting())
    assert [ids.tolist() for ids in packing._encode(pa.array(texts), ranks)] == one_by_one
    assert sum(encoded) < 1_000


def test_related_documents_share_a_shard(spark, monkeypatch):
    """Made-up documents on 60 topics, in far more text than a shard holds, and a large group of copies."""
    rng = np.random.default_rng(5)
    names = [["".join(rng.choice(list("abcdefghijklmnop"), 7)) for _ in range(30)] for _ in range(60)]
    rows = [(i, " ".join(["the"] * 20 + list(rng.permutation(names[i % 60])[:28]))) for i in range(600)]
    rows += [(i, "one text that very many others repeat " * 20) for i in range(600, 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len({r.sequence_id >> 40 for r in packing.pack_documents(docs).collect()}) == 1
    monkeypatch.setattr(packing, "SHARD_TOKENS", 10_000, raising=False)
    shards = {r.doc_id: r.sequence_id >> 40 for r in packing.pack_documents(docs).collect()}
    together = [sum(shards[j] == shards[i] for j in range(i % 60, 600, 60)) for i in range(600)]
    assert len(set(shards.values())) >= 10 and np.mean(together) > 5
    assert max(np.bincount([shards[i] for i in range(600, 1200)])) < 300


def greedy(word, pieces):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return 1
        word, n = word[size:], n + 1
    return n


def test_piece_counts_match_greedy_split(odd_docs, odd_texts, no_docs):
    rng = np.random.default_rng(3)
    for _ in range(30):
        pieces = {tuple(rng.integers(97, 100, rng.integers(1, 5)).tolist()) for _ in range(12)} | {(256,), (97, 256), (98, 97, 256)}
        counter = wordpieces.PieceCounter(sorted(pieces))
        for _ in range(60):
            word = rng.integers(97, 100, rng.integers(1, 12)).tolist()
            assert counter.count(bytes(word)) == greedy((*word, 256), pieces)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = set(wordpieces.read_pieces(path))
    rows = {r.doc_id: r for r in wordpieces.count_pieces(odd_docs).collect()}
    for i, text in odd_texts.items():
        words = (text or "").lower().encode().split()
        assert (rows[i].n_words, rows[i].n_pieces) == (len(words), sum(greedy((*w, 256), pieces) for w in words))
    assert wordpieces.count_pieces(no_docs).collect() == []


def labelled(i):
    """A made-up page; its layout depends on ``i``."""
    words = f"Some words of page {i}."
    main = "".join(f"<p>{words * k}</p>" for k in (1, 3, 2))
    outer = ["article", "main", 'div class="content"'][i % 3]
    other = ["nav", "footer", 'div class="sidebar"', 'section id="comments"'][i % 4]
    end = outer.split()[0], other.split()[0]
    return (
        f'<body><div data-main="no"><{other}><a href="/">{words}</a></{end[1]}></div>'
        f'<{outer} data-main="yes"><h1>Title {i}</h1>{main}</{end[0]}>'
        f'<div data-main="no"><{other}><p>{words}</{end[1]}></div></body>'
    )


def test_main_text_of_held_out_pages(spark):
    model = main_text.train(labelled(i) for i in range(60))
    html = [labelled(i).replace(' data-main="no"', "").replace(' data-main="yes"', "") for i in range(60, 90)]
    odd = [None, "", "   ", "<", "<p", "<script>if (a < b) x()</script>", "&amp;" * 3]
    rows = [(i, None, h) for i, h in enumerate(html + odd)]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    for k in range(30):
        words = f"Some words of page {k + 60}."
        assert found[k].text == f"Title {k + 60} {words} {words * 3} {words * 2}" and found[k].n_chars == len(found[k].text)
    assert [found[30 + i].text for i in (0, 1, 2, 5)] == [""] * 4


def test_blocks_of_broken_markup():
    html = "<title>T</title><p>a&nbsp;&amp; <b>b<br>c<p>d</b> e<ul><li>f<li>g <i>h</i></ul>i<style>x</style><!-- y -->j</div>k"
    assert [b.text for b in main_text.read_blocks(html)] == ["a & b c", "d e", "f", "g h", "i", "j", "k"]
