"""Joining documents whose sets of five-word shingles are similar.

A chosen-path join: each run samples a shingle from every document with shared
randomness, so that similar documents mostly sample the same one and meet in
a bucket. Buckets that are still large are split again by further samples,
up to ``DEPTH`` times. All pairs within a final bucket are compared by their
exact Jaccard similarity. Independent runs are repeated until every pair is
found with the probability ``TARGET_RECALL``, even one that is just similar
enough and whose buckets are split at every level.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.components import connected_components
from smogline.llm.words import Words, hash_windows, hash_words, mix
from smogline.operators.sizing import broadcast_if_small
from smogline.session import scratch_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Least probability with which a pair of similar documents is found.
TARGET_RECALL = 0.999
#: Samples that a pair must share, at most, to meet in a run.
DEPTH = 3
#: Two documents share a sample with a probability equal to their similarity.
RUNS = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - MIN_SIMILARITY**DEPTH))
#: Documents in a bucket from which on it is split by another sample, and
#: from which on a bucket that stays large is compared in tiles by several tasks.
SPLIT_ABOVE, TILE = 200, 500
#: Rows with sets that a task builds before it passes them on.
_ROWS_AT_ONCE = 5_000
_STEP = 0x9E3779B97F4A7C15


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles and where each text's begin; a shorter text is one shingle."""
    keys, starts = hash_windows(words, SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        whole = _sequences(words)[short]
        at = np.searchsorted(starts, words.offsets[short])
        keys, starts = np.insert(keys, at, whole), np.insert(starts, at, words.offsets[short])
    return keys, np.searchsorted(starts, words.offsets)


def _sequences(words: Words, salt: int = 0) -> np.ndarray:
    """A hash of each text's sequence of words; 0 for texts without any."""
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], words.counts) + salt
    return mix(_sum_by_text(mix(words.hashes + place.astype(np.uint64) * np.uint64(_STEP)), words.offsets))


def _sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _sample(batches):
    """For every text with words, a hash of its words and the path of shingles that each run samples."""
    for batch in batches:
        words = hash_words(batch["text"])
        keys, offsets = _shingles(words)
        filled = np.flatnonzero(np.diff(offsets))
        paths = np.empty((len(filled), RUNS, DEPTH), np.uint64)
        for run in range(RUNS):
            path = np.full(len(filled), run, np.uint64)
            for level in range(DEPTH if len(filled) else 0):
                seed = np.uint64((run * DEPTH + level + 1) * _STEP % 2**64)
                path = mix(path * np.uint64(31) + np.minimum.reduceat(mix(keys + seed), offsets[:-1][filled]))
                paths[:, run, level] = path
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(pa.array(filled)),
                batch["text_hash"].take(pa.array(filled)),
                pa.array(_sequences(words)[filled].view(np.int64)),
                pa.array(_sequences(words, 1 << 40)[filled].view(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(paths.ravel().view(np.int64)), RUNS * DEPTH).cast(
                    pa.list_(pa.int64())
                ),
            ],
            ["doc_id", "text_hash", "words_a", "words_b", "paths"],
        )


def _final_buckets(texts: DataFrame) -> DataFrame:
    """The bucket of every text in every run: the first on its path that isn't large, else the last."""
    per_run = F.transform(
        F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.struct(r.alias("run"), F.slice("paths", r * DEPTH + 1, F.lit(DEPTH)).alias("path"))
    )
    chosen = texts.select("id", F.explode(per_run).alias("r")).select("id", "r.run", "r.path", F.lit(None).cast("long").alias("bucket"))
    for level in range(DEPTH - 1):
        here = F.when(F.col("bucket").isNull(), F.get("path", F.lit(level)))
        chosen = chosen.withColumn("here", here)
        large = chosen.where("here is not null").groupBy("here").count().where(F.col("count") > SPLIT_ABOVE)
        large = broadcast_if_small(large.select("here", F.lit(True).alias("large")))
        chosen = chosen.join(large, "here", "left").select(
            "id", "run", "path", F.when(F.col("large").isNull(), F.coalesce("bucket", "here")).alias("bucket")
        )
    return chosen.select("id", "run", F.coalesce("bucket", F.get("path", F.lit(DEPTH - 1))).alias("bucket"))


def _sets(batches):
    """A row for each bucket and tile that a text is compared in, with its set of shingles."""
    for batch in batches:
        keys, offsets = _shingles(hash_words(batch["text"]))
        sets = [np.unique(keys[a:b].astype(np.uint32)).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        rows = []
        for node, copies, places, own in zip(batch["id"].to_pylist(), batch["copies"].to_pylist(), batch["places"].to_pylist(), sets):
            buckets = np.full(RUNS, node, np.int64)  # a run without company has a bucket of its own
            for place in places:
                buckets[place["run"]] = place["bucket"]
            for place in places:
                tiles = -(-place["size"] // TILE)
                tile = int(mix(np.array([node], np.int64).view(np.uint64))[0] % np.uint64(tiles))
                for other in range(tiles):
                    pair = (min(tile, other) << 32) + max(tile, other)
                    rows.append((place["bucket"], pair, place["run"], tile, node, copies, buckets.tobytes(), own))
            if len(rows) >= _ROWS_AT_ONCE:
                yield _as_batch(rows)
                rows = []
        if rows:
            yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _ROW.types)], schema=_ROW)


_ROW = pa.schema(
    [("bucket", pa.int64()), ("pair", pa.int64()), ("run", pa.int32()), ("tile", pa.int32()), ("id", pa.int64())]
    + [("copies", pa.int64()), ("buckets", pa.binary()), ("shingles", pa.binary())]
)


def _compare(batches):
    """For each text of each bucket: how many documents it newly links to, and the smallest text it is linked with."""
    for group in _groups(batches):
        nodes = group["id"].to_numpy()
        first = np.append(True, nodes[1:] != nodes[:-1])  # repeated input rows come more than once
        group, nodes = group.filter(pa.array(first)), nodes[first]
        if len(nodes) < 2:
            continue
        similar = _similar([np.frombuffer(x.as_py(), np.uint32) for x in group["shingles"]])
        tile, pair = group["tile"].to_numpy(), group["pair"][0].as_py()
        if pair >> 32 != pair & 0xFFFFFFFF:
            similar &= tile[:, None] != tile
        np.fill_diagonal(similar, False)
        if not similar.any():
            continue
        new = similar.copy()
        buckets = np.frombuffer(b"".join(group["buckets"].to_pylist()), np.int64).reshape(-1, RUNS)
        for run in range(group["run"][0].as_py()):
            new &= buckets[:, run][:, None] != buckets[:, run]  # such pairs were counted in that run
        links = new @ group["copies"].to_numpy()
        root = nodes.copy()
        while True:
            least = np.minimum(root, np.where(similar, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(root), pa.array(links.astype(np.int64))], ["id", "root", "links"]
        )


def _groups(batches):
    """Consecutive rows of the same bucket and pair of tiles, across batches; groups of one are left out."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        bucket, pair = table["bucket"].to_numpy(), table["pair"].to_numpy()
        ends = np.flatnonzero((bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])) + 1
        begin = 0
        for end in ends:
            if end - begin > 1:
                yield table.slice(begin, end - begin)
            begin = end
        rest = table.slice(begin)
    if rest is not None and rest.num_rows > 1:
        yield rest


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``MIN_SIMILARITY`` or more."""
    sizes = np.array([len(s) for s in sets], np.float32)
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        shared = np.array([[0, common], [common, 0]], np.float32)
    else:
        values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
        useful = counts > 1  # others are in no intersection
        place = np.cumsum(useful) - 1
        row, column = row[useful[column]], place[column[useful[column]]]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for first in range(0, int(useful.sum()), 4096):
            part = slice(*np.searchsorted(column, [first, first + 4096]))
            has = np.zeros((len(sets), 4096), np.float32)
            has[row[part], column[part] - first] = 1
            shared += has @ has.T
    return shared >= MIN_SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-4


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near copies of every document, and its number of links.

    Takes ``doc_id`` (integer) and ``text``. Returns doc_id, text_hash,
    class_id (the smallest id among all documents that it is linked to
    directly or through others) and n_links: documents with at least
    ``MIN_SIMILARITY``, exact copies included. Texts without words are never
    linked and have their own id as class. Repeated rows are copies of each
    other. A null id is allowed; a class of nothing else has a null class_id.
    """
    spark = docs.sparkSession
    identified = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    path = scratch_path(spark, "samples")
    identified.mapInArrow(
        _sample, "doc_id long, text_hash long, words_a long, words_b long, paths array<long>"
    ).write.parquet(path)
    sampled = spark.read.parquet(path)

    # Equal texts are joined as one, under the row that stands for them.
    path = scratch_path(spark, "texts")
    sampled.groupBy("words_a", "words_b").agg(
        F.min("doc_id").alias("first_id"),
        F.min_by("text_hash", F.struct("doc_id", "text_hash")).alias("text_hash"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value("paths").alias("paths"),
    ).withColumn("id", F.coalesce("first_id", "words_a")).write.parquet(path)
    texts = spark.read.parquet(path)

    path = scratch_path(spark, "buckets")
    _final_buckets(texts).write.parquet(path)
    buckets = spark.read.parquet(path)
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    places = (
        buckets.join(shared, "bucket")
        .groupBy("id")
        .agg(F.collect_list(F.struct("run", "bucket", "size")).alias("places"))
        .join(texts.select("id", "first_id", "copies", "text_hash"), "id")
    )
    first = identified.select(F.col("doc_id").alias("first_id"), "text_hash", "text")
    same = first["first_id"].eqNullSafe(places["first_id"]) & (first["text_hash"] == places["text_hash"])
    wanted = first.join(places, same).select("id", "copies", "places", "text")
    path = scratch_path(spark, "links")
    rows = wanted.mapInArrow(_sets, "bucket long, pair long, run int, tile int, id long, copies long, buckets binary, shingles binary")
    (
        rows.repartition("bucket", "pair")
        .sortWithinPartitions("bucket", "pair", "id")
        .mapInArrow(_compare, "id long, root long, links long")
        .write.parquet(path)
    )
    found = spark.read.parquet(path)
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        texts.select("id", "first_id", "copies", "words_a", "words_b")
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "words_a",
            "words_b",
            F.coalesce("component", "first_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked = sampled.join(classes, ["words_a", "words_b"]).select("doc_id", "text_hash", "class_id", "n_links")
    empty = identified.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return linked.unionAll(empty)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest id."""
    found = near_duplicates(docs)
    others = found.where(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(others["doc_id"]) & (F.xxhash64(docs["text"]) == others["text_hash"])
    left = docs.join(others, same, "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
