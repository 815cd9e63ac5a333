"""Finding benchmark passages in documents with a prefix-filtered join.

An item's windows are its runs of ``WINDOW_WORDS`` consecutive words. A text
that holds a window holds its rarest word, so only that word, the window's
necessary prefix, is joined with the documents' words. The word's place in the
window tells where the window would begin and end; starts before the text
or ends beyond it are ruled out, and the words between are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.session import scratch_path

WINDOW_WORDS = 13
#: A document is contaminated if at least this percentage of its words lies in found windows.
MIN_HIT_PERCENT = 5
#: Windows broadcast at a time; more are joined in several passes.
WINDOWS_AT_ONCE = 300_000

# ASCII characters that are neither digits nor letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    words = F.array_remove(F.split(text, _BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _plain(words: Column) -> Column:
    """Words as one text with A-Z in lower case."""
    return F.translate(F.array_join(words, " "), _CAPITALS, _CAPITALS.lower())


def _windows(items: DataFrame) -> DataFrame:
    """Each distinct window: its text, number of words and the items that hold it."""
    split = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    each = split.select("item_id", "words", F.explode(starts).alias("start"))
    return (
        each.select("item_id", _plain(F.slice("words", F.col("start"), F.lit(WINDOW_WORDS))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def _with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the word of each window that documents hold least often, and its place.

    Words are compared in lower case here, which can only add candidates.
    """
    placed = windows.select("window", "items", F.posexplode(F.split("window", " ")).alias("at", "word")).withColumn(
        "word", F.lower("word")
    )
    wanted = placed.select("word").distinct()
    if wanted.count() <= WINDOWS_AT_ONCE:
        wanted = F.broadcast(wanted)
    found = docs.select(F.explode(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
    frequency = found.join(wanted, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (
        placed.join(frequency, "word", "left")
        .groupBy("window")
        .agg(
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("rarest"),
            F.any_value("items").alias("items"),
            F.count(F.lit(1)).cast("int").alias("length"),
        )
        .where("rarest.n > 0")
        .select("rarest.word", "rarest.at", "length", "window", "items")
    )


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document lies in passages of benchmark items.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item shorter
    than a window is a window of its own; items without words never match.
    Returns doc_id, text_hash, n_words, n_hit (words within found windows),
    items (sorted ids as texts of the items found) and contaminated. Null
    texts have no words. Equal rows each get a row; a null item id
    marks words as hit but isn't listed.
    """
    path = scratch_path(docs.sparkSession, "windows")
    _with_rarest_word(_windows(items), docs).write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    passes = -(-windows.count() // WINDOWS_AT_ONCE) or 1
    parts = [windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.unionAll, (_found(docs, part, i == 0) for i, part in enumerate(parts)))
    hits = found.groupBy("doc_id", "text_hash", "n_words").agg(
        F.count_if(F.col("start").isNull()).alias("copies"),
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    spans = F.filter("spans", lambda s: s["start"].isNotNull())
    places = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    counted = hits.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.sort_array("items").alias("items"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")
    enough = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= MIN_HIT_PERCENT * F.col("n_words"))
    return counted.withColumn("contaminated", enough)


def _found(docs: DataFrame, windows: DataFrame, with_documents: bool) -> DataFrame:
    """A row for each place of a window in a document; with a null start, also one for each document."""
    split = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words"))
    marked = F.array_prepend("words", F.lit("")) if with_documents else F.col("words")
    each = split.select("doc_id", "text_hash", "n_words", "words", F.posexplode(marked).alias("place", "found"))
    start = F.col("place") - F.lit(int(with_documents)) - F.col("at")
    same = (
        (F.lower("found") == F.col("word"))
        & (start >= 0)
        & (start + F.col("length") <= F.col("n_words"))
        & (_plain(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length"))) == F.col("window"))
    )
    joined = each.join(F.broadcast(windows), same, "left" if with_documents else "inner")
    return joined.where(F.col("window").isNotNull() | (F.col("found") == "")).select(
        "doc_id",
        "text_hash",
        F.col("n_words").cast("long").alias("n_words"),
        F.when(F.col("window").isNotNull(), start).alias("start"),
        "length",
        "items",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    bad = benchmark_hits(docs, items).where("contaminated").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(docs["text"]) == bad["text_hash"])
    return docs.join(bad, same, "left_anti")
