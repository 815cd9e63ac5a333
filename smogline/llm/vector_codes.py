"""Compressing vectors into short codes by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the nearest
entry of a small codebook for its position. Entries are searched through a
tree: a few of them split the others among themselves, and for each split
entry and each branch the tree keeps the range of distances between them. By the triangle
inequality, a part's distance to the split entries rules out whole branches. All
arithmetic is on integers, so codes don't depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators.sizing import broadcast_if_small
from smogline.session import scratch_path

#: Steps per unit in which components are measured.
SCALE = 4096
#: Largest size of a component, so that sums of squares fit into 64 bits.
MAX_COMPONENT = 16_384
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Entries that split each node of the tree.
_SPLITS = 4


@dataclass
class Node:
    """Split entries, the branch under each, and the range of distances from split i to branch j, itself included."""

    splits: np.ndarray
    branches: list[Node | None]
    nearest: np.ndarray
    farthest: np.ndarray


def _squares(parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
    away = parts - entry
    return np.einsum("...i,...i->...", away, away)


def _root_below(squares: np.ndarray) -> np.ndarray:
    """A whole number that the root is certainly not below."""
    return np.floor(np.sqrt(squares)).astype(np.int64) - 1


def _root_above(squares: np.ndarray) -> np.ndarray:
    """A whole number that the root is certainly not above."""
    return np.ceil(np.sqrt(squares)).astype(np.int64) + 1


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """The search tree over ``entries`` (one in each row), or those numbered ``members``.

    Split entries are chosen far from each other. Every other entry goes to the
    branch of its nearest one.
    """
    members = np.arange(len(entries)) if members is None else members
    splits = [0]
    away = _squares(entries[members], entries[members[0]])
    distances = [away]
    while len(splits) < min(_SPLITS, len(members)):
        away = away.copy()
        away[splits] = -1
        splits.append(int(away.argmax()))
        distances.append(_squares(entries[members], entries[members[splits[-1]]]))
        away = np.minimum(away, distances[-1])
    table = np.array(distances)
    owner = table.argmin(axis=0)
    owner[splits] = np.arange(len(splits))
    own = [owner == j for j in range(len(splits))]
    rest = np.ones(len(members), bool)
    rest[splits] = False
    branches = [build_tree(entries, members[x & rest]) if (x & rest).any() else None for x in own]
    nearest = np.array([[_root_below(row[x]).min() for x in own] for row in table])
    farthest = np.array([[_root_above(row[x]).max() for x in own] for row in table])
    return Node(members[splits], branches, nearest, farthest)


def find_nearest(tree: Node, entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the nearest entry (of equally near ones the first) and the squared distance.

    A branch is left out only if it lies strictly beyond the best entry so far, with
    roots rounded away from that decision, so ties are always compared as integers.
    """
    best = np.full(len(parts), np.iinfo(np.int64).max)
    which = np.full(len(parts), len(entries))
    todo = [(tree, np.arange(len(parts)))]
    while todo:
        node, rows = todo.pop()
        squares = np.array([_squares(parts[rows], entries[i]) for i in node.splits])
        for i, found in zip(node.splits, squares):
            better = (found < best[rows]) | ((found == best[rows]) & (i < which[rows]))
            best[rows[better]], which[rows[better]] = found[better], i
        reach, below, above = _root_above(best[rows]), _root_below(squares), _root_above(squares)
        for j, branch in enumerate(node.branches):
            if branch:
                beyond = (below - reach > node.farthest[:, j, None]) | (above + reach < node.nearest[:, j, None])
                left = rows[~beyond.any(axis=0)]
                if len(left):
                    todo.append((branch, left))
    return which, best


def _assign(units: pa.Array, codebooks: np.ndarray, trees: list[Node]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts by position, the entry of each and its squared distance."""
    positions, _, width = codebooks.shape
    cut = units.flatten().to_numpy(zero_copy_only=False).reshape(-1, positions, width).transpose(1, 0, 2)
    found = [find_nearest(tree, book, parts) for tree, book, parts in zip(trees, codebooks, cut)]
    return cut, np.array([x[0] for x in found]), np.array([x[1] for x in found])


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors without missing or non-finite components, measured in whole steps.

    Returns vec_id, label and units. Units are null for vectors of another length than most
    and for those with a component beyond :data:`MAX_COMPONENT`.
    """
    kept = vectors.select("vec_id", "label", "embedding").where(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = next((row["length"] for row in lengths.limit(1).collect()), 0)
    usable = (F.size("embedding") == length) & F.forall("embedding", lambda x: F.abs(x) <= MAX_COMPONENT)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return kept.select("vec_id", "label", F.when(usable, steps).alias("units"))


def train_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array [part][entry][component], from the units of :func:`whole_vectors`.

    They start as the parts of the vectors with the smallest ids. Each round moves
    every entry to the mean (rounded down) of the parts nearest to it; one that no part
    is nearest to stays. Tasks send one sum for each entry and component.
    """
    usable = whole.where(F.col("units").isNotNull())
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "units").select("units").limit(entries).collect()
    start = np.array([row["units"] for row in first], np.int64)
    if not start.size:
        return np.empty((parts, 0, 0), np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"Vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = usable.select("units").mapInArrow(_sum_parts(codebooks), "place int, total long")
        totals = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], np.int64)
        for place, total in sums.groupBy("place").agg(F.sum("total")).collect():  # as many rows as the codebooks have numbers
            totals[place] = total
        moved, counts = totals[: codebooks.size].reshape(codebooks.shape), totals[codebooks.size :]
        counts = counts.reshape(codebooks.shape[:2])
        codebooks[counts > 0] = moved[counts > 0] // counts[counts > 0][:, None]
    return codebooks


def _sum_parts(codebooks: np.ndarray):
    """A function for tasks: the sums of the parts nearest to each entry, then how many those are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in codebooks if len(book)]
        moved, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            cut, which, _ = _assign(batch["units"], codebooks, trees)
            for i, (parts, own) in enumerate(zip(cut, which)):
                np.add.at(moved[i], own, parts)
                counts[i] += np.bincount(own, minlength=len(counts[i]))
        totals = np.concatenate((moved.ravel(), counts.ravel()))
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(totals[filled])], ["place", "total"])

    return add


def encode(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, entries (the nearest one of each part) and error, the sum of their squared distances."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in codebooks if len(book)]
        for batch in batches:
            _, which, away = _assign(batch["units"], codebooks, trees)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(which)
            codes = pa.ListArray.from_arrays(ends, which.T.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], codes, pa.array(away.sum(axis=0))], ["vec_id", "label", "entries", "error"]
            )

    kinds = ", ".join(f"{c} {whole.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    schema = f"{kinds}, entries array<int>, error long"
    usable = whole.where(F.col("units").isNotNull())
    left = whole.where(F.col("units").isNull())
    unusable = left.select("vec_id", "label", F.lit(None).cast("array<int>").alias("entries"), F.lit(None).cast("long").alias("error"))
    return usable.mapInArrow(assign, schema).unionByName(unusable)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    Takes ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are
    ignored. Returns one row per vector that has no missing or non-finite component: vec_id, label,
    entries, error and label_error, the errors' sum over all vectors with that
    label (no label counts as one; null if it exceeds 64 bits).

    A vector whose length differs from that of most, or with a component beyond
    :data:`MAX_COMPONENT`, gets null entries and error and shapes no codebook. Repeated ids are rows like
    any other. If there are fewer vectors than entries, each is one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    whole_vectors(vectors).write.parquet(f"{path}/whole")
    whole = spark.read.parquet(f"{path}/whole")
    codebooks = train_codebooks(whole, parts, entries, rounds)
    encode(whole, codebooks).write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    sums = codes.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    joined = codes.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "label", "entries", "error", "label_error"), codebooks


def hex_code(entries: Column) -> Column:
    """The numbers of a vector's entries as text, two hexadecimal digits each."""
    return F.array_join(F.transform(entries, lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
