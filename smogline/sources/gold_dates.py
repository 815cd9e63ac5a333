"""Replacing whole dates of Gold without ever losing a row.

The new contents are first written to a work folder. Only when that copy is
complete do they replace the dates in Gold. An interrupted run is finished by calling it again with the
same work folder: it then replaces the dates from the copy, whatever state they are in.
Until then nothing else may write to Gold. Other dates aren't touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.schema import GOLD_COLUMNS, GOLD_SCHEMA
from smogline.session import scratch_path
from smogline.sources.gold import read_gold


def saved_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A small table that a run wrote, or None if it didn't get that far."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def filed_under(gold: DataFrame, dates: list) -> DataFrame:
    """Gold rows of these partitions, whatever day their readings are from; other files are skipped."""
    filed = F.col("ingest_date").isin([d for d in dates if d is not None])
    return gold.where(filed | F.col("ingest_date").isNull() if None in dates else filed)


def replace_dates(
    spark: SparkSession, gold_path: str, work_path: str, changes: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Give some dates of Gold new contents; return the report on them.

    ``changes`` takes Gold and returns a report, whose column ``dates`` has the dates that each row
    concerns, and all rows that these dates hold afterwards. It is called only if no earlier run
    with the same ``work_path`` got past the copy.
    """
    report = saved_table(spark, f"{work_path}/report")
    if report is None:
        found, rows = changes(read_gold(spark, gold_path))
        copy = scratch_path(spark, "new-dates")
        rows.select(*GOLD_COLUMNS).hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(copy)
        # One file, written last: if it exists, the copy is complete.
        found.withColumn("copy", F.lit(copy)).coalesce(1).write.parquet(f"{work_path}/report")
        report = spark.read.parquet(f"{work_path}/report")
    if saved_table(spark, f"{work_path}/done") is None:
        concerned = {row[0] for row in report.select(F.explode("dates")).distinct().collect()}  # a row per date
        if concerned:
            new = spark.read.schema(GOLD_SCHEMA).parquet(report.first()["copy"]).select(*GOLD_COLUMNS)
            new.hint("rebalance", "ingest_date").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("ingest_date").parquet(gold_path)
            left = {row[0] for row in new.select("ingest_date").distinct().collect()}
            nothing = spark.createDataFrame([], GOLD_SCHEMA).drop("ingest_date")
            for date in concerned - left - {None}:  # overwriting by date skips those that have no rows any more
                nothing.write.mode("overwrite").parquet(f"{gold_path}/ingest_date={date}")
        spark.range(1).coalesce(1).write.parquet(f"{work_path}/done")
    return report.drop("copy")
