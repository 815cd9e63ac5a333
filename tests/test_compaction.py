"""Compaction keeps Gold's rows, reaches the file sizes asked for and survives an interruption."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from smogline.plans import compaction
from smogline.plans.compaction import compact_gold, date_files
from smogline.session import scratch_path
from smogline.sources.gold import create_gold, read_gold

TARGET = 60_000


def _rows(spark, path):
    return Counter(map(str, read_gold(spark, path).collect()))


@pytest.fixture
def gold(spark):
    """Made-up readings: a large and a small date in many files, a single file, and rows without a date."""
    path = scratch_path(spark, "scattered-gold")
    create_gold(spark, path)
    for date, rows, files in (("2024-01-01", 20_000, 12), ("2024-01-02", 50, 5), ("2024-01-03", 9, 1), (None, 20, 3)):
        n = F.col("id")
        spark.range(0, rows, 1, files).select(
            (n % 7).alias("location_id"),
            (n % 50).alias("sensor_id"),
            F.when(n % 11 == 0, F.lit(float("nan"))).when(n % 13 > 0, F.rand(5)).alias("measurement_value"),
            F.timestamp_micros(n % 5_000 * 1_000_001).alias("utc_timestamp"),
            F.lit(1.5).alias("latitude"),
            F.lit(None).cast("double").alias("longitude"),
            F.lit(date).cast("date").alias("ingest_date"),
            F.lit("2024-02-01").cast("timestamp").alias("last_updated"),
        ).write.mode("append").partitionBy("ingest_date").parquet(path)
    return path


def test_compaction_keeps_rows_and_reaches_sizes(spark, gold):
    before = _rows(spark, gold)
    report = {str(r[0]): (r[1], r[2]) for r in compact_gold(spark, gold, scratch_path(spark, "work"), TARGET).collect()}
    assert _rows(spark, gold) == before
    assert report["2024-01-01"][0] == 12 and report["2024-01-01"][1] > 1
    assert (report["2024-01-02"], report["2024-01-03"], report["None"]) == ((5, 1), (1, 1), (3, 1))
    assert date_files(spark, gold, TARGET).where("not compact").isEmpty()
    files = {r[0] for r in spark.read.format("binaryFile").load(gold).select("path").collect()}
    compact_gold(spark, gold, scratch_path(spark, "work"), TARGET)
    assert {r[0] for r in spark.read.format("binaryFile").load(gold).select("path").collect()} == files


def test_interrupted_compaction_is_finished_from_its_copy(spark, gold, monkeypatch):
    before, work, write = _rows(spark, gold), scratch_path(spark, "work"), compaction._write

    def lose_a_date(rows, sizes, path, target_bytes, mode):
        if path != gold:
            return write(rows, sizes, path, target_bytes, mode)
        # Stops when one date has lost its rows.
        none = read_gold(spark, gold).where("ingest_date = '2024-01-02'").limit(1)
        none.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(path)
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "_write", lose_a_date)
    with pytest.raises(KeyboardInterrupt):
        compact_gold(spark, gold, work, TARGET)
    assert _rows(spark, gold) != before
    monkeypatch.setattr(compaction, "_write", write)
    compact_gold(spark, gold, work, TARGET)
    assert _rows(spark, gold) == before


def test_empty_gold(spark):
    path = scratch_path(spark, "empty-gold")
    create_gold(spark, path)
    assert compact_gold(spark, path, scratch_path(spark, "work")).isEmpty()
