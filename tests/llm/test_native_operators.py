import datetime
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from smogline.llm import quality
from smogline.llm.decontamination import benchmark_hits, drop_contaminated
from smogline.llm.pseudonyms import permute_characters, permute_number, pseudonymise

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures_of(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(0, 70, 3)] + [(None, 1, None), (3, None, None)], "doc_id long, quality int, toxic int")


def test_measures_match_brute_force(spark, odd_texts, odd_docs, labels):
    extra = {100: "a b c d a b c\nx\n#$ x\nx\nx", 101: "r r r r r r", 102: "a b a b a b a | <>", 103: "A\n\nA\n \nA"}
    docs = odd_docs.select("doc_id", "text", "lang").unionAll(
        spark.createDataFrame([(i, t, "en") for i, t in extra.items()], "doc_id long, text string, lang string")
    )
    rows = quality.quality_report(docs, labels, stratum="lang").collect()
    texts = odd_texts | extra
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == measures_of(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_cutoffs_reject_bad_and_toxic_but_keep_good(spark):
    """Made-up labelled documents: junk full of symbols, insults, and some good ones with a few symbols."""
    rows = []
    for i in range(6000):
        body = " ".join(f"word{i}x{j}" for j in range(60))
        body = {2: body + " #", 3: body.replace(" ", "# "), 4: body + " you dolt"}.get(i % 5, body)
        rows.append((i, re.sub("[0-9]", lambda m: chr(97 + int(m[0])), body), i % 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    labels = docs.select("doc_id", (F.col("kind") != 3).cast("int").alias("quality"), (F.col("kind") == 4).cast("int").alias("toxic"))
    judged = quality.keep_good(docs, labels)
    assert judged.columns == docs.columns
    kept = {r.kind: r["count"] for r in judged.groupBy("kind").count().collect()}
    assert kept == {0: 1200, 1: 1200, 2: 1200}


def test_rare_languages_share_cutoffs(spark):
    """Made-up languages with too few labels each, one of them without any, and one with many."""
    rows = []
    for i in range(5000):
        lang = "many" if i < 3000 else f"few{i % 5}"
        rows.append((i, lang, {"symbols": 3.0 if i % 7 == 0 else 0.0} | dict.fromkeys(["capitals", "repeated_words", "repeated_lines", "insults"], 0.0)))
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, measures map<string,double>")
    labels = measured.where("stratum <> 'few4'").select("doc_id", (F.col("doc_id") % 7 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    languages = {"many", "few0", "few1", "few2", "few3", "few4"}
    assert {r.stratum: r.cutoffs for r in quality.choose_cutoffs(measured, labels).collect()} == dict.fromkeys(languages, {"symbols": 2.0})
    fewer = labels.where("doc_id < 3100")  # the pool is too small by itself
    assert {r.stratum for r in quality.choose_cutoffs(measured, fewer).collect()} == languages
    assert quality.choose_cutoffs(measured, labels.limit(50)).collect() == []


def test_exact_binomial_tail(spark):
    cases = [(0, 300), (1, 300), (3, 500), (9, 1000), (20, 100_000)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = [r[0] for r in df.select(quality._chance_of_at_most(F.col("k"), F.col("n"), 0.01)).collect()]
    from math import comb

    exact = [sum(comb(n, j) * 0.01**j * 0.99 ** (n - j) for j in range(k + 1)) for k, n in cases]
    assert got == pytest.approx(exact, rel=1e-6, abs=1e-300)


def test_quality_of_nothing(no_docs, odd_docs, labels):
    assert quality.quality_report(no_docs, labels).collect() == []
    assert quality.keep_good(odd_docs, labels.limit(0)).columns == odd_docs.columns


PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits_of(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        own = plain_words(passage)
        for size, starts in [(13, range(len(own) - 12))] if len(own) >= 13 else [(len(own), range(bool(own)))]:
            for s in starts:
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == own[s : s + size]:
                        hit |= set(range(i, i + size))
                        found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def test_benchmark_hits_match_brute_force(spark, odd_texts, odd_docs, no_docs):
    passages = [odd_texts[67][100:400], odd_texts[50][:300].upper(), "ONE-two  three", "word", "", None, "absent " * 20]
    items = list(enumerate(passages, 8)) + [(30, passages[0]), (None, odd_texts[33]), (8, passages[0])]
    table = spark.createDataFrame(items, "item_id long, text string")
    again = odd_docs.where("doc_id in (50, 60)")
    rows = benchmark_hits(odd_docs.unionAll(again), table).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*odd_texts, 50, 60])
    for r in rows:
        n_words, n_hit, found = hits_of(odd_texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, found), r.doc_id
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    bad = {r.doc_id for r in rows if r.contaminated}
    kept = drop_contaminated(odd_docs, table)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == odd_texts.keys() - bad and bad
    assert benchmark_hits(no_docs, table).collect() == []
    assert benchmark_hits(odd_docs, table.limit(0)).where("n_hit > 0").count() == 0


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    """All values are made up for the test."""
    values = {
        "card": "4539578763621486",
        "spaced card": "4539 5787 6362 1486",
        "phone": "+1 (499) 555-6503",
        "ip": "144.137.247.239",
        "ssn": "123-45-6789",
        "date": "2021-02-28",
        "slashes": "31/12/1999",
        "email": "some.one34@mail7.example.com",
        "secret": "b44e15e09fd311c3cf3163b66d5a9875b883d8ce",
    }
    clean = ["4539578763621487", "version 2.0.", "256.1.1.1", "2021-02-30", "12 34", "", "a@b", "12345", "99/99/2020"]
    rows = [(k, f"Say {v}, please {v}.") for k, v in values.items()] + [(f"clean {i}", t) for i, t in enumerate(clean)]
    docs = spark.createDataFrame([*rows, ("null", None)], "doc_id string, text string")
    out = {r.doc_id: r.text for r in pseudonymise(docs, "key").collect()}
    other = {r.doc_id: r.text for r in pseudonymise(docs, "other key").collect()}
    assert out["null"] is None and [out[f"clean {i}"] for i in range(len(clean))] == clean
    for kind, value in values.items():
        found = re.fullmatch("Say (.*), please (.*)\\.", out[kind])
        assert found[1] == found[2] != value and out[kind] != other[kind], kind
        shape = lambda x: re.sub(r"\d", "9", re.sub("[a-z]", "a", x))
        if kind == "ip":
            assert all(0 <= int(x) < 256 for x in found[1].split("."))
        elif kind == "secret":
            assert re.fullmatch("[0-9a-f]{40}", found[1])
        else:
            assert shape(found[1]) == shape(value)
        if "card" in kind:
            assert luhn(found[1])
        if kind in ("date", "slashes"):
            datetime.datetime.strptime(found[1], "%Y-%m-%d" if kind == "date" else "%d/%m/%Y")
        if kind == "email":
            assert found[1].endswith("@mail7.example.com")


def test_one_pseudonym_however_written(spark):
    """All values are made up for the test."""
    same = [
        ["4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1486"],
        ["378282246310005", "3782 822463 10005"],
        ["+1 (499) 555-6503", "499-555-6503", "(499) 555-6503", "+1.499.555.6503"],
        ["+49 30 12345678", "+493012345678", "+49 (30) 1234-5678"],
        ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
        ["GB29NWBK60161331926819", "GB29 NWBK 6016 1331 9268 19"],
    ]
    others = ["8.8.8.8", "13.02.2021", "2001:db8:85a3::8a2e:370:7334", "fe80:0:0:0:a:b:c:d"]
    clean = ["GB29 NWBK 6016 1331 9268 18", "at 12:30:45", "A::B", "32.13.2021", "version 1.2.3", "+12"]
    long_host = "me@" + ".".join(["part"] * 100_000)
    texts = [f"See {v}." for v in [*sum(same, []), *others, *clean]] + ["8.8.8.8", long_host]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    changed = dict(zip(sum(same, []) + others, (t[4:-1] for t in out)))
    for spellings in same:
        plain = [re.sub(r"\W", "", changed[v])[-10:] for v in spellings]
        assert len(set(plain)) == 1 and plain[0] != re.sub(r"\W", "", spellings[0])[-10:], spellings
        assert [re.sub(r"\w", "x", changed[v]) for v in spellings] == [re.sub(r"\w", "x", v) for v in spellings]
    assert luhn(changed["378282246310005"])
    account = changed["GB29NWBK60161331926819"]
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 and account[:2] == "GB"
    assert all(changed[v] != v for v in others)
    datetime.datetime.strptime(changed["13.02.2021"], "%d.%m.%Y")
    assert out[len(changed) : -2] == texts[len(changed) : -2]
    assert out[-2] == changed["8.8.8.8"] and out[-1].endswith("@" + long_host[3:]) and out[-1] != long_host


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(7 * 11).select(
        permute_number(F.floor(F.col("id") / 11), F.col("id") % 11, 7, 11, "k", "test").alias("p")
    )
    assert numbers.select("p.left", "p.right").distinct().where("left < 7 and right < 11").count() == 77
    texts = spark.range(1000).select(permute_characters(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "test").alias("p"))
    assert texts.distinct().where(F.col("p").rlike("^[0-9]{3}$")).count() == 1000
