"""Streaming reads of the landing zone and of saved API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.schema import LANDING_SCHEMA

#: Saved API responses as stored.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Files are taken oldest first; the age limit only has to exceed the span
# of the folder's history so that no waiting file is skipped.
_MAX_FILE_AGE = "36500d"


def landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Landed files as a stream of (file_name, landed_at, content), oldest first."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
        .load(landing_dir)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("content"),
        )
    )


def landed_rows_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The same stream from a Parquet table that holds landed files as rows and is appended to in landing order.

    All rows appended since the last run make one batch, since the order
    within an append isn't kept.
    """
    return (
        spark.readStream.schema(LANDING_SCHEMA).option("maxFileAge", _MAX_FILE_AGE).parquet(table_dir)
    )


def saved_responses(spark: SparkSession, responses_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Saved API responses (Parquet files) as a stream, oldest file first."""
    return (
        spark.readStream.schema(RESPONSES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(responses_dir)
    )
