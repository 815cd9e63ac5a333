"""Silver: Parquet partitioned by the UTC event date (``ingest_date``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.schema import SILVER_STORED_SCHEMA

STORED_COLUMNS = [f.name for f in SILVER_STORED_SCHEMA.fields]


def write_silver(rows: DataFrame, path: str) -> bool:
    """Replace all of Silver at ``path`` with ``rows``; False (and no write) when empty.

    The overwrite is static: dates absent from ``rows`` disappear. Each date
    is spread over as many files as its size needs (REBALANCE lets adaptive
    execution split a large day) instead of landing in one task.
    """
    if rows.isEmpty():
        return False
    (
        rows.select(*STORED_COLUMNS)
        .hint("rebalance", "ingest_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("ingest_date")
        .parquet(path)
    )
    return True


def append_silver(rows: DataFrame, path: str, staging: str | None = None) -> None:
    """Add ``rows`` to Silver at ``path``, and make new partitions visible in the table ``staging``."""
    rows.select(*STORED_COLUMNS).write.mode("append").partitionBy("ingest_date").parquet(path)
    if staging:
        refresh_staging_table(rows.sparkSession, staging)


def refresh_staging_table(spark: SparkSession, name: str) -> None:
    """Make files and partitions written since the table was registered visible in it."""
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException:  # no partition has been written yet
        pass
    spark.catalog.refreshTable(name)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver with its lineage columns; ``ingest_date`` as text."""
    return spark.read.schema(SILVER_STORED_SCHEMA).parquet(path).select(*STORED_COLUMNS)


def register_staging_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose the Silver folder as table ``name`` over its files, every date partition visible.

    The partition value comes back as a DATE through partition inference.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    refresh_staging_table(spark, name)
    return spark.table(name).withColumn("ingest_date", F.col("ingest_date").cast("date"))


