"""Compacting Gold: few large files per date instead of many small ones.

Incremental merges add files to every date they touch. Dates with more than
one small file, or with a file far above the target size, are written anew;
the others stay as they are. A date's rows are first copied to a work folder.
Only when the copy is complete does it replace the date in Gold, so an
interrupted run loses nothing: called again with the same work folder, it
replaces the dates from the copy. Nothing else may write to Gold until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.schema import GOLD_COLUMNS
from smogline.session import configure, scratch_path
from smogline.sources.gold import read_gold
from smogline.sources.gold_dates import filed_under, saved_table

TARGET_FILE_BYTES = 128 * 1024 * 1024
_ORDER = ["ingest_date", "location_id", "sensor_id", "utc_timestamp"]


def date_files(spark: SparkSession, gold_path: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per ingest_date of Gold: n_files, n_bytes and whether the date is compact already.

    A compact date has at most one file below half of ``target_bytes`` and none
    above twice that size. Files are listed, not read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(gold_path)
    if "ingest_date" not in files.columns:  # no date has been written yet
        files = files.withColumn("ingest_date", F.lit(None)).limit(0)
    small, large = F.col("length") < target_bytes / 2, F.col("length") > target_bytes * 2
    return files.groupBy(F.col("ingest_date").cast("date").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").alias("n_bytes"),
        ((F.count_if(small) <= 1) & (F.count_if(large) == 0)).alias("compact"),
    )


def _write(rows: DataFrame, sizes: DataFrame, path: str, target_bytes: int, mode: str) -> None:
    """Write ``rows`` by date, each date in as many equal files as its bytes in ``sizes`` need."""
    files = F.greatest(F.round(F.col("n_bytes") / target_bytes), F.lit(1)).cast("int")
    # a small row per date; each of its files is the work of one task
    dates = sizes.select("ingest_date", files.alias("files")).orderBy("ingest_date").collect()
    plan, tasks = [], 0
    for date, n in dates:
        plan.append((date, n, tasks))
        tasks += n
    placed = F.broadcast(rows.sparkSession.createDataFrame(plan, "date date, files int, first int"))
    task = F.col("first") + F.pmod(F.xxhash64(*_ORDER[1:]), F.col("files")).cast("int")
    (
        rows.join(placed, rows["ingest_date"].eqNullSafe(placed["date"]))
        .repartitionById(tasks, task)
        .select(*GOLD_COLUMNS)
        .sortWithinPartitions(*_ORDER)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(path)
    )


def compact_gold(
    spark: SparkSession, gold_path: str, work_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact Gold at ``gold_path``; return each date's number of files before and after.

    ``work_path`` is a new folder for each compaction, or that of an interrupted one to finish it.
    """
    configure(spark)
    before = saved_table(spark, f"{work_path}/before")
    if before is None:
        copy = scratch_path(spark, "compacted")
        found = date_files(spark, gold_path, target_bytes).withColumn("copy", F.lit(copy)).collect()
        listed = spark.createDataFrame(
            found, "ingest_date date, n_files long, n_bytes long, compact boolean, copy string"
        )
        scattered = listed.where(~F.col("compact"))
        if not scattered.isEmpty():
            _write(filed_under(read_gold(spark, gold_path), [r[0] for r in scattered.select("ingest_date").collect()]), scattered, copy, target_bytes, "errorifexists")
        # One file, written last: if it exists, the copy is complete.
        listed.coalesce(1).write.parquet(f"{work_path}/before")
        before = spark.read.parquet(f"{work_path}/before")
    scattered = before.where(~F.col("compact"))
    if saved_table(spark, f"{work_path}/done") is None:
        if not scattered.isEmpty():
            copy = scattered.first()["copy"]
            # Sorted rows take less room than the scattered files did, so sizes come from the copy.
            _write(read_gold(spark, copy), date_files(spark, copy), gold_path, target_bytes, "overwrite")
        spark.range(1).coalesce(1).write.parquet(f"{work_path}/done")
    after = date_files(spark, gold_path, target_bytes).select(F.col("ingest_date").alias("date"), F.col("n_files").alias("files_after"))
    return before.join(after, before["ingest_date"].eqNullSafe(after["date"])).select(
        "ingest_date", F.col("n_files").alias("files_before"), "files_after"
    )
