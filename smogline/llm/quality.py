"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Every document gets a few measures (share of symbols, of repeated words, and
so on). A rule rejects documents whose measure exceeds a cutoff. Cutoffs are chosen per stratum, such as a
language. Half of its labelled documents say in which order to tighten the rules, the least harmful step first. The
other half then tests the rules together, step by step: an exact binomial test must show that
they reject at most the allowed share of good documents. As steps are tested in a fixed order up to the first that
fails, only the number of strata needs a correction. Strata with too few labels to prove anything share
the cutoffs that all labels prove together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.sampling import bounded_sample
from smogline.llm.words import SPACE_CLASS, split_words
from smogline.operators.filtering import keep_where
from smogline.operators.sizing import broadcast_if_small
from smogline.session import scratch_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a stratum's good documents that all rules together may reject, and
#: the probability that any of the bounds behind this fails.
MAX_FALSE_REJECTION, ERROR_LEVEL = 0.05, 0.05
#: Labelled documents read to learn insulting words; half of the labels at most.
INSULT_SAMPLE = 20_000
#: Min-hashes of their words that near copies have in common.
_KIN_HASHES = 6

#: Cutoffs tried for each measure.
CUTOFFS = {
    "symbols": [0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0],
    "capitals": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "repeated_words": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
    "repeated_lines": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
    "insults": [0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.1],
}


def measure(docs: DataFrame, stratum: str | None = None, insults: dict[str, list[str]] | None = None) -> DataFrame:
    """The measures of every document's whole text.

    Returns the input row as the struct ``doc``, and n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, stratum and
    measures (a map from rule to value). A null text has no words. ``insults``
    lists the insulting words of each stratum.
    """
    group = F.coalesce(F.col(f"doc.{stratum}").cast("string"), F.lit("")) if stratum else F.lit("")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    split = docs.select(F.struct("*").alias("doc")).select("doc", split_words(text).alias("words"))
    words = F.col("words")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        windows.alias("windows"),
        lines.alias("lines"),
    )
    ranked = counted.withColumn("ranked", _repeated_windows(F.col("windows")))
    placed = ranked.withColumn("starts", _places_of_repeats(F.col("ranked")))
    found = placed.select(
        "doc",
        "n_words",
        "word_chars",
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("starts"), 3).alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.coalesce(
            *(F.when(group == g, F.regexp_count(F.lower(text), F.lit(_any_of(own)))) for g, own in (insults or {}).items()), F.lit(0)
        ).alias("n_insults"),
    )
    per_word = F.greatest("n_words", F.lit(1))
    values = {
        "symbols": F.col("n_symbols") / per_word,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / per_word,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "insults": F.col("n_insults") / per_word,
    }
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return found.select(
        "doc",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        group.alias("stratum"),
        F.create_map(*(x for name in CUTOFFS for x in (F.lit(name), values[name]))).alias("measures"),
    )


def _any_of(words: list[str]) -> str:
    return r"(?<!\p{L})(?:" + "|".join(map(re.escape, sorted(words))) + r")(?!\p{L})"


def _repeated_windows(windows: Column) -> Column:
    """The windows with their places, in order of their hashes; null where none repeats."""
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))


def _places_of_repeats(ranked: Column) -> Column:
    """Sorted places of the windows that have an equal neighbour in ``ranked``."""
    equal = F.filter(
        ranked,
        lambda x, i: (x["hash"] == F.get(ranked, i - 1)["hash"]) | (x["hash"] == F.get(ranked, i + 1)["hash"]),
    )
    return F.sort_array(F.transform(equal, lambda x: x["at"]))


def _covered(starts: Column, length: int) -> Column:
    """Number of words covered by windows of ``length`` words at the sorted ``starts``."""
    nexts = F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1)))
    steps = F.zip_with(starts, nexts, lambda a, b: F.least(F.lit(length), b - a))
    return F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0)).cast("long")


def _half(doc_id: str) -> Column:
    """0 for labels that teach insulting words and the order of steps, 1 for those held out to test these."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2))


def learn_insults(docs: DataFrame, labels: DataFrame, stratum: str | None = None) -> dict[str, list[str]]:
    """For each stratum the words that its toxic documents use far more often than its others.

    Reads at most ``INSULT_SAMPLE`` labelled documents. Near copies count once: documents with
    the same min-hashes of their words.
    """
    teaching = labels.where((_half("doc_id") == 0) & F.col("toxic").isNotNull())
    sample = bounded_sample(teaching, "doc_id", INSULT_SAMPLE).select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    group = F.coalesce(F.col(stratum).cast("string"), F.lit("")) if stratum else F.lit("")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    read = docs.select("doc_id", "text", group.alias("stratum")).join(F.broadcast(sample), "doc_id")
    read = read.select("doc_id", "stratum", "toxic", words.alias("words"))
    kin = F.array(*(F.array_min(F.transform("words", lambda w, i=i: F.xxhash64(w, F.lit(i)))) for i in range(_KIN_HASHES)))
    single = read.groupBy("stratum", "toxic", kin.alias("kin")).agg(F.min_by("words", "doc_id").alias("words"))
    marked = single.select("stratum", "toxic", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    counts = marked.groupBy("stratum", "word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    # The empty word stands once in every document.
    texts = counts.where("word = ''").select("stratum", F.col("toxic").alias("all_toxic"), F.col("clean").alias("all_clean"))
    shares = counts.where("word <> ''").join(F.broadcast(texts), "stratum")
    toxic, clean = F.try_divide("toxic", "all_toxic"), F.try_divide("clean", "all_clean")
    found: dict[str, list[str]] = {}
    for row in shares.where((F.col("toxic") >= 5) & (toxic >= 0.05) & (clean * 20 <= toxic)).select("stratum", "word").collect():
        found.setdefault(row["stratum"], []).append(row["word"])
    return found


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The cutoffs of each stratum, as a map from rule to cutoff.

    ``measured`` has doc_id, stratum and measures. ``labels`` has doc_id,
    quality and toxic; a document is good if its quality is 1 and it isn't
    toxic. Of the steps that pass their test, that wins up to which the rules reject most
    bad documents, each good one counting against ten; the first on a tie.
    """
    good = (F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", good.alias("good"), (_half("doc_id") == 0).alias("teaches"))
    # Every label counts for its stratum and, under null, for all of them together.
    groups = F.explode(F.array(F.col("stratum"), F.lit(None)))
    labelled = measured.join(known, "doc_id").select(groups.alias("judged_as"), "good", "teaches", "measures")

    rules = F.array(
        *(F.struct(F.lit(rule).alias("rule"), F.lit(float(c)).alias("cutoff")) for rule in CUTOFFS for c in CUTOFFS[rule])
    )
    exceeded = F.filter(rules, lambda r: F.col("measures")[r["rule"]] > r["cutoff"])
    tried = labelled.where("teaches").select("judged_as", "good", F.explode(exceeded).alias("r"))
    tried = tried.groupBy("judged_as", "r.rule", "r.cutoff").agg(F.count_if("good").alias("lost"), F.count_if(~F.col("good")).alias("caught"))
    step = F.struct("lost", (-F.col("caught")).alias("missed"), (-F.col("cutoff")).alias("strictness"), "rule", "cutoff")
    steps = tried.where("caught > 10 * lost").groupBy("judged_as").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    steps = steps.withColumnRenamed("judged_as", "_group")

    first = F.array_min(F.transform("steps", lambda s, i: F.when(F.col("measures")[s["rule"]] > s["cutoff"], i)))
    tested = labelled.where("NOT teaches").join(F.broadcast(steps), F.col("judged_as").eqNullSafe(F.col("_group")), "left")
    rejected = tested.groupBy("judged_as", first.alias("step")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    of_group = Window.partitionBy("judged_as")
    so_far = of_group.orderBy(F.col("step").asc_nulls_last())
    sums = rejected.withColumns({"lost": F.sum("good").over(so_far), "caught": F.sum("bad").over(so_far), "n_good": F.sum("good").over(of_group)})
    level = ERROR_LEVEL / max(1, labelled.select("judged_as").distinct().count())
    enough = _chance_of_at_most(F.lit(0), F.col("n_good"), MAX_FALSE_REJECTION) <= level
    passed = F.col("step").isNotNull() & (_chance_of_at_most(F.col("lost"), F.col("n_good"), MAX_FALSE_REJECTION) <= level)
    gain = F.col("caught") - 10 * F.col("lost")
    best = sums.groupBy("judged_as").agg(
        F.bool_or(enough).alias("enough"), F.max_by(F.when(passed & (gain > 0), F.col("step")), F.when(passed & (gain > 0), F.struct(gain, -F.col("step")))).alias("last")
    )
    taken = best.join(steps, F.col("judged_as").eqNullSafe(F.col("_group"))).where("last IS NOT NULL")
    taken = taken.select("judged_as", F.explode(F.slice("steps", F.lit(1), F.col("last") + 1)).alias("s"))
    strictest = taken.groupBy("judged_as", "s.rule").agg(F.min("s.cutoff").alias("cutoff"))
    chosen = strictest.groupBy("judged_as").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    alone = best.where("enough AND judged_as IS NOT NULL").select(F.col("judged_as").alias("stratum"), "judged_as")
    judged_as = measured.select("stratum").distinct().join(alone, "stratum", "left")
    same = judged_as["judged_as"].eqNullSafe(chosen["judged_as"])
    return judged_as.join(F.broadcast(chosen), same).select("stratum", "cutoffs")


def _chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most ``k`` successes in ``n`` trials of chance ``p``; 1 where ``k`` exceeds the mean.

    Terms follow from one another as logarithms, so none is lost to underflow.
    """
    none = n * F.log1p(F.lit(-p))
    total = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))),
        F.struct(none.alias("term"), F.exp(none).alias("sum")),
        lambda s, j: _next_term(s, s["term"] + F.log((n - j + 1) / j * F.lit(p / (1 - p)))),
        lambda s: s["sum"],
    )
    return F.when(k > n * F.lit(p), F.lit(1.0)).when(k == 0, F.exp(none)).otherwise(total)


def _next_term(state: Column, term: Column) -> Column:
    return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false for documents that fail the base rules or exceed a cutoff."""
    judged = measured.join(broadcast_if_small(cutoffs), "stratum", "left")
    exceeds = F.exists(F.map_entries("cutoffs"), lambda c: F.col("measures")[c["key"]] > c["value"])
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(exceeds, F.lit(False)))


def _measured_once(docs: DataFrame, stratum: str | None, insults: dict[str, list[str]]) -> DataFrame:
    """The measures without the texts, written to the shared scratch folder."""
    path = scratch_path(docs.sparkSession, "quality")
    measure(docs, stratum, insults).select(F.col("doc.doc_id").alias("doc_id"), "*").drop("doc").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def quality_report(docs: DataFrame, labels: DataFrame, stratum: str | None = None) -> DataFrame:
    """The measures and verdict of every document.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic. Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, stratum and measures. Repeated rows each get a row;
    without usable labels only the base rules apply.
    """
    measured = _measured_once(docs, stratum, learn_insults(docs, labels, stratum))
    return judge(measured, choose_cutoffs(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str | None = None) -> DataFrame:
    """The documents that :func:`quality_report` keeps, with all their columns.

    Cutoffs need the measures of labelled documents only, so the others are measured once.
    """
    insults = learn_insults(docs, labels, stratum)
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = choose_cutoffs(_measured_once(labelled, stratum, insults), labels)
    judged = judge(measure(docs, stratum, insults), cutoffs).select("doc", "kept")
    return keep_where(judged, F.col("kept")).select("doc.*")
