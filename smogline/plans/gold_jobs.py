"""Loading Gold: insert-only merges, backfills, replays and the full refresh.

Gold is a folder of Parquet partitioned by ``ingest_date`` that is only
appended to. Every job computes the rows it adds, pins them with a
checkpoint in the shared checkpoint folder (so that reading them again
cannot see the Gold they were appended to, and a lost executor cannot
change them), appends them and reports how many it added. One writer at a
time: two concurrent merges could both insert a key that is new to both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.timeparse import parse_instant
from smogline.operators.contract import accepted_of_checked, checked_items, flat_records, rejects_of_checked
from smogline.operators.filtering import keep_where
from smogline.operators.merge import (
    SILVER_KEY,
    first_per_key,
    insertable,
    to_gold,
    unmatched,
    with_key,
    without_key,
)
from smogline.operators.landing import silver_rows
from smogline.schema import BRONZE_COLUMNS
from smogline.session import configure, pin
from smogline.sources.bronze import read_landing, read_written, write_batch
from smogline.sources.gold import append_gold, create_gold, read_gold
from smogline.plans.jobs import rebuild_silver

DEFAULT_AS_OF = "2024-04-01T00:00:00Z"


@dataclass
class MergeResult:
    inserted: DataFrame
    count: int
    set_aside: DataFrame | None = None


def _append_pinned(rows: DataFrame, gold_path: str) -> MergeResult:
    pinned = pin(rows)
    return MergeResult(pinned, append_gold(pinned, gold_path))


def merge_silver(
    spark: SparkSession,
    silver: DataFrame,
    gold_path: str,
    as_of=DEFAULT_AS_OF,
    dedupe: bool = True,
    days: list | None = None,
    set_aside_path: str | None = None,
    set_aside_mode: str = "errorifexists",
    archive: DataFrame | None = None,
) -> MergeResult:
    """Insert-only merge of Silver rows into Gold at ``gold_path`` (created when missing).

    With ``dedupe`` one row per new key is inserted, from the earliest-landed
    file, and rows with a null key part are set aside (returned in
    ``set_aside``). Without it every unmatched row is inserted, as a plain
    ``MERGE ... WHEN NOT MATCHED THEN INSERT`` does: a key landed twice is
    inserted twice and null keys are inserted on every run. ``days`` (the
    UTC dates of the source's readings) limits the Gold read to readings of those dates; it is
    found from the source when its rows are kept anyway, to write ``set_aside_path``. With ``dedupe``, rows set
    aside for a null key part are also written to ``set_aside_path`` (a new
    folder) when one is given. ``archive`` holds further Gold rows, which are
    matched but never written.
    """
    configure(spark)
    create_gold(spark, gold_path)
    gold = _with_archive(read_gold(spark, gold_path), archive)
    if not (dedupe and set_aside_path):
        result = _append_pinned(insertable(silver, gold, as_of, dedupe, days), gold_path)
        result.set_aside = without_key(silver) if dedupe else None
        return result
    rows = silver.persist(StorageLevel.MEMORY_AND_DISK)  # read twice below, parsed once
    try:
        if days is None:
            found = rows.select(F.to_date("ingest_date")).distinct().collect()  # a small row per day
            days = [row[0] for row in found if row[0]]
        result = _append_pinned(insertable(rows, gold, as_of, dedupe, days), gold_path)
        without_key(rows).write.mode(set_aside_mode).parquet(set_aside_path)
    finally:
        rows.unpersist()
    result.set_aside = spark.read.schema(silver.schema).parquet(set_aside_path)
    return result


def _with_archive(gold: DataFrame, archive: DataFrame | None) -> DataFrame:
    return gold if archive is None else archive.select(*gold.columns).unionByName(gold)


def merge_and_read(
    spark: SparkSession, silver: DataFrame, gold_path: str, as_of=DEFAULT_AS_OF, archive: DataFrame | None = None
) -> DataFrame:
    """The plain insert-only merge (every unmatched row inserted), returning the whole Gold afterwards."""
    merge_silver(spark, silver, gold_path, as_of, dedupe=False, archive=archive)
    return _with_archive(read_gold(spark, gold_path), archive)


def backfill(
    spark: SparkSession,
    silver: DataFrame,
    gold_path: str,
    first_date: str,
    last_date: str,
    as_of=DEFAULT_AS_OF,
    set_aside_path: str | None = None,
    archive: DataFrame | None = None,
) -> MergeResult:
    """Reload the event dates ``first_date``..``last_date`` (inclusive) into Gold, idempotently.

    Only Silver rows of those UTC dates are considered. They are matched
    against every Gold row whose instant lies in the range, in whatever
    partition it is filed. Rows set aside for a null key part are written to
    ``set_aside_path`` when one is given.
    """
    in_range = silver.where(F.col("ingest_date").between(first_date, last_date))
    first, last = dt.date.fromisoformat(first_date), dt.date.fromisoformat(last_date)
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    return merge_silver(
        spark, in_range, gold_path, as_of, dedupe=True, days=days, set_aside_path=set_aside_path, archive=archive
    )


def replay_in_order(
    spark: SparkSession, landing: DataFrame, gold_path: str, archive: DataFrame | None = None
) -> MergeResult:
    """Merge landed files into Gold one after another in landing order, in one pass.

    A record is inserted when no Gold row and no earlier file has its key:
    every record of the first file (by landed_at, then name) holding a key
    new to Gold is inserted, repeats within that file included; records
    with a null key part never match and are always inserted. Each
    inserted row carries its file's landed_at as load stamp, so Gold ends
    exactly as after file-by-file merges, without one job per file.
    """
    configure(spark)
    create_gold(spark, gold_path)
    # Parsed once and kept: both the grouping and the join below read it.
    rows = silver_rows(landing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        file_order = F.struct("landed_at", "file_name")
        keyed = with_key(rows)
        # The first file per key is a grouped minimum (reduced in every task
        # before the shuffle); joining it back lets adaptive execution split a
        # key held by very many files instead of sending all its copies to one task.
        first_file = keyed.groupBy(*SILVER_KEY).agg(F.min(file_order).alias("_first_file"))
        in_first = keyed.join(first_file, SILVER_KEY).where(file_order == F.col("_first_file"))
        gold = _with_archive(read_gold(spark, gold_path), archive)
        fresh = unmatched(in_first.select(*rows.columns), gold)
        inserted = fresh.unionByName(without_key(rows))
        stamped = to_gold(inserted, DEFAULT_AS_OF, keep=("landed_at",)).withColumn(
            "last_updated", F.col("landed_at")
        ).drop("landed_at")
        return _append_pinned(stamped, gold_path)
    finally:
        rows.unpersist()


@dataclass
class RefreshResult:
    batch_path: str | None
    silver_written: bool
    merge: MergeResult


def full_refresh(
    spark: SparkSession,
    responses: DataFrame,
    bronze_root: str,
    silver_path: str,
    gold_path: str,
    quarantine_root: str,
    label: str,
    as_of=DEFAULT_AS_OF,
    archive: DataFrame | None = None,
) -> RefreshResult:
    """Run the chain once from saved responses: validate, land, rebuild Silver, merge into Gold.

    Accepted items of every distinct successful response are landed as
    batch ``label``; Silver is rebuilt from all of Bronze; each new key is
    inserted once, from the earliest request (then smallest response id and
    item position). Rejected items and unreadable timestamps are written
    under ``quarantine_root``.
    """
    configure(spark)
    # Each body is parsed and checked once; accepted items and rejects are read from it.
    checked = pin(checked_items(responses, ["response_id", "requested_at"]))
    rejects_of_checked(checked).write.mode("errorifexists").parquet(f"{quarantine_root}/items")
    batch = write_batch(accepted_of_checked(checked).select(*BRONZE_COLUMNS), bronze_root, label)
    landed, written = read_landing(spark, bronze_root), None
    if batch:
        # The form of the batch just written is known; other files may have any.
        landed = landed.where(~F.col("file_name").contains(f"/{batch.rstrip('/').rpartition('/')[2]}/"))
        written = read_written(spark, batch)
    silver = rebuild_silver(
        spark,
        landed,
        silver_path,
        f"{quarantine_root}/files",
        f"{quarantine_root}/timestamps",
        written,
    )
    # Copies of a response stored twice share their key, so taking one row per key removes them too.
    accepted = flat_records(checked, ["response_id", "requested_at"]).withColumn(
        "timestamp_casted", parse_instant(F.col("utc_timestamp"))
    )
    readable = keep_where(accepted, F.col("timestamp_casted").isNotNull())
    order = [F.col("requested_at"), F.col("response_id"), F.col("item_pos")]
    source = first_per_key(with_key(readable), SILVER_KEY, order)
    create_gold(spark, gold_path)
    new = to_gold(unmatched(source, _with_archive(read_gold(spark, gold_path), archive)), as_of)
    return RefreshResult(batch, silver.written, _append_pinned(new, gold_path))
