"""Convert landed Bronze files to Silver as they arrive.

Each micro-batch parses its files once and writes Silver rows and the names
of corrupt files. A batch's rows lie in partitions of their own within each
date, so a batch replayed after a failure replaces what its first attempt
left there, and every file counts exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogline.operators.landing import corrupt_of_landed, landed_rows, silver_of_landed
from smogline.schema import SILVER_STORED_SCHEMA
from smogline.session import configure
from smogline.sources.silver import STORED_COLUMNS
from smogline.streaming.sources import landed_files

_PARTITIONS = ("ingest_date", "batch")


def add_batch_to_silver(files: DataFrame, batch_id: int, silver_path: str, quarantine_path: str) -> None:
    """Parse one batch of landed files; write its Silver rows and set corrupt files aside."""
    landed = landed_rows(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        corrupt_of_landed(landed).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        (
            silver_of_landed(landed)
            .select(*STORED_COLUMNS, F.lit(batch_id).alias("batch"))
            .hint("rebalance", "ingest_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*_PARTITIONS)
            .parquet(silver_path)
        )
    finally:
        landed.unpersist()


def start_silver_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    silver_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start adding Silver rows (and quarantining corrupt files) as files land.

    ``landing`` is the folder in which they land, or a stream of their
    file_name, landed_at and content. ``silver_path`` belongs to the stream:
    its dates are divided by batch, unlike those of a rebuilt Silver.
    """
    configure(spark)
    files = landed_files(spark, landing, files_per_batch) if isinstance(landing, str) else landing
    empty = spark.createDataFrame([], SILVER_STORED_SCHEMA).withColumn("batch", F.lit(0).cast("long"))
    empty.write.mode("ignore").partitionBy(*_PARTITIONS).parquet(silver_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch_to_silver(batch, batch_id, silver_path, quarantine_path)

    writer = files.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
