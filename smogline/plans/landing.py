"""Queries over the landing zone: Bronze records, timestamps, Silver rows and their Gold mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.text import BATCH_LABEL_FORMAT, batch_label_of
from smogline.functions.timeparse import parse_instant, utc_date_text
from smogline.operators.landing import (
    bronze_records,
    corrupt_files,
    silver_rows,
    unreadable_timestamps,
    with_instant,
)
from smogline.operators.merge import first_landed, to_gold, unmatched
from smogline.plans._inputs import table
from smogline.schema import SILVER_COLUMNS
from smogline.session import scratch_path

#: Default load stamp of merges run by the queries.
DEFAULT_AS_OF = "2024-04-01T00:00:00Z"
#: A reading that lands more than this many days after it was taken is a backfill.
LATE_AFTER_DAYS = 2


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "landing_files")


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every readable landed file, with a fixed schema; corrupt files are listed aside by name."""
    files = _landing(spark, data_dir)
    corrupt_files(files).write.parquet(scratch_path(spark, "corrupt-files"))
    return bronze_records(files).drop("landed_at")


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that cannot be read as records."""
    return corrupt_files(_landing(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct timestamp text in Bronze with the UTC instant it names (null if none)."""
    texts = bronze_records(_landing(spark, data_dir)).select("utc_timestamp").where(
        F.col("utc_timestamp").isNotNull()
    ).distinct()
    return texts.select("utc_timestamp", parse_instant(F.col("utc_timestamp")).alias("instant"))


def partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct timestamp text in Bronze with the UTC date of its instant as text."""
    texts = bronze_records(_landing(spark, data_dir)).select("utc_timestamp").where(
        F.col("utc_timestamp").isNotNull()
    ).distinct()
    return texts.select("utc_timestamp", utc_date_text(parse_instant(F.col("utc_timestamp"))).alias("ingest_date"))


def silver_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze record with its parsed instant and UTC date; nothing filtered."""
    return with_instant(bronze_records(_landing(spark, data_dir))).select(*SILVER_COLUMNS)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze records whose timestamp text is missing or cannot be read."""
    return unreadable_timestamps(_landing(spark, data_dir))


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: how many records reach Silver, and whether it writes anything."""
    files = _landing(spark, data_dir)
    kept = silver_rows(files).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    per_file = files.select("file_name").join(kept, "file_name", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return per_file.select("file_name", records.alias("records"), (records > 0).alias("written"))


def batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's run label, the instant it names, and whether it matches the landing second."""
    files = _landing(spark, data_dir)
    label = batch_label_of(F.col("file_name"))
    label_time = F.try_to_timestamp(label, F.lit(BATCH_LABEL_FORMAT))
    return files.select(
        "file_name",
        label.alias("label"),
        label_time.alias("label_time"),
        (label_time == F.date_trunc("second", F.col("landed_at"))).alias("label_matches"),
    )


def late_landed_readings(spark: SparkSession, data_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Silver records whose file landed more than ``days`` after the reading was taken."""
    rows = silver_rows(_landing(spark, data_dir))
    delay_hours = (F.unix_micros("landed_at") - F.unix_micros("timestamp_casted")) / F.lit(3_600_000_000.0)
    late = rows.where(F.col("landed_at") > F.col("timestamp_casted") + F.make_dt_interval(F.lit(days)))
    return late.select(
        "file_name",
        "landed_at",
        "location_id",
        "sensor_id",
        "timestamp_casted",
        delay_hours.cast("double").alias("delay_hours"),
    )


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct Silver timestamp text with the instant Gold stores and compares."""
    rows = silver_rows(_landing(spark, data_dir))
    return rows.groupBy("utc_timestamp").agg(F.min("timestamp_casted").alias("gold_timestamp"))


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct Silver date text with the same calendar date as a DATE."""
    rows = silver_rows(_landing(spark, data_dir)).select(F.col("ingest_date").alias("ingest_date_text")).distinct()
    return rows.select("ingest_date_text", F.to_date("ingest_date_text", "yyyy-MM-dd").alias("ingest_date"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Silver row per natural key, from the earliest-landed file."""
    return first_landed(silver_rows(_landing(spark, data_dir))).select(*SILVER_COLUMNS)


def gold_project(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver rows mapped to Gold's eight columns with the load stamp ``as_of``."""
    return to_gold(silver_rows(_landing(spark, data_dir)), as_of)


def new_rows_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose natural key Gold does not hold, compared as instants."""
    rows = silver_rows(_landing(spark, data_dir)).select(*SILVER_COLUMNS)
    return unmatched(rows, table(spark, data_dir, "gold_readings"))
