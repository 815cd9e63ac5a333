import random

import pytest

SCHEMA = "doc_id long, text string, lang string, block string, id string, words string"


def invented_text(rng, words):
    """Made-up prose for the tests: common and rare words, some line breaks, some other white space."""
    common = ["the", "of", "and", "in", "Über", "É", "x"]
    return "".join(
        (rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdeéß", k=rng.randint(2, 9))))
        + rng.choice([" "] * 8 + ["\n", "\t ", " b "])
        for _ in range(words)
    )


@pytest.fixture(scope="session")
def odd_texts():
    """Texts with copies, near copies, shared passages, nulls, empty and long ones; by id, made up for the tests."""
    rng = random.Random(7)
    texts = {i: invented_text(rng, rng.choice([1, 4, 13, 60, 200])) for i in range(40)}
    passage = invented_text(rng, 30)
    for i in (3, 9, 21, 33):
        texts[i] = invented_text(rng, 20) + " " + passage + " " + invented_text(rng, 20)
    base = invented_text(rng, 300)
    texts |= {50: base, 51: base, 52: base.replace("\n", " "), 53: base + " and more words", 54: "new start " + base}
    texts |= {60: None, 61: None, 62: "", 63: " \n\t ", 64: "word", 65: "word", 66: "one two three", 67: invented_text(rng, 6000)}
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as a table with other columns whose names operators might use themselves."""
    rows = [(i, text, "en" if i % 3 else None, "b", None, "w") for i, text in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
