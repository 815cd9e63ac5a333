"""Merge landed Bronze files into Gold as they arrive.

Each micro-batch parses its files as the Silver rebuild does and merges
them insert-only (one row per new key, earliest-landed file first). Files
arrive oldest first, so a key seen in an earlier batch is already in Gold
and is never inserted again. Re-running a batch after a failure inserts
nothing twice: its keys are then in Gold. Corrupt files, unreadable timestamps
and rows with a null key part are written per batch to the quarantine folder,
replacing what a failed attempt left there.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogline.operators.landing import corrupt_of_landed, landed_rows, rejects_of_landed, silver_of_landed
from smogline.plans.gold_jobs import merge_silver
from smogline.session import configure
from smogline.sources.gold import create_gold
from smogline.streaming.sources import landed_files

def merge_batch_into_gold(
    spark: SparkSession,
    files: DataFrame,
    batch_id: int,
    gold_path: str,
    quarantine_dir: str,
    as_of=None,
    archive: DataFrame | None = None,
) -> int:
    """Merge one batch of landed files into Gold; return the rows inserted."""
    landed = landed_rows(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        corrupt_of_landed(landed).write.mode("overwrite").parquet(f"{quarantine_dir}/files/batch={batch_id}")
        rejects_of_landed(landed).write.mode("overwrite").parquet(f"{quarantine_dir}/timestamps/batch={batch_id}")
        rows = silver_of_landed(landed)
        # one small row per reading date in the batch
        days = [r[0] for r in rows.select(F.to_date("ingest_date")).distinct().collect()]
        if not days:
            return 0
        stamp = as_of or dt.datetime.now(dt.timezone.utc)
        aside = f"{quarantine_dir}/keys/batch={batch_id}"
        return merge_silver(
            spark, rows, gold_path, stamp, days=days, set_aside_path=aside, set_aside_mode="overwrite", archive=archive
        ).count
    finally:
        landed.unpersist()


def start_gold_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    gold_path: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    as_of=None,
    files_per_batch: int = 1000,
    available_now: bool = True,
    archive: DataFrame | None = None,
) -> StreamingQuery:
    """Start merging landed files into Gold at ``gold_path``.

    ``landing`` is the folder in which files land, or a stream of their
    file_name, landed_at and content whose batches follow landed_at.
    ``archive`` holds further Gold rows, which are matched but never written.

    ``as_of`` fixes every load stamp (otherwise each batch's load time).
    With ``available_now`` the query processes what has landed and stops.
    """
    configure(spark)
    create_gold(spark, gold_path)
    stream = landed_files(spark, landing, files_per_batch) if isinstance(landing, str) else landing

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into_gold(spark, batch, batch_id, gold_path, quarantine_dir, as_of, archive)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
