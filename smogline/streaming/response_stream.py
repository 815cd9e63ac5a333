"""Validate saved API responses as a stream and land accepted items to Bronze.

A response stored twice counts once: each micro-batch records the ids that
it lands by day of request, and leaves out those which an earlier batch
recorded. Copies share their request time, so only the days at hand are
looked up, and no state grows with the history. A batch parses and checks
its bodies once, then lands the accepted items as JSON Lines carrying their
response_id and item position, and the rejected items and unusable bodies,
with their reasons, as Parquet. The outputs of a batch go to folders named
after the batch id. A batch replayed after a failure replaces them, whole or
half-written, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogline.functions.jsonvalue import field, parse_json, strict_string, typed_double, typed_long
from smogline.operators.contract import accepted_of_checked, checked_items, rejects_of_checked
from smogline.operators.sizing import broadcast_if_small
from smogline.session import configure
from smogline.sources.bronze import record_line
from smogline.streaming.sources import saved_responses

_IDS_SCHEMA = "response_id long, day date, batch long"


def not_landed_before(batch: DataFrame, batch_id: int, ids_dir: str) -> DataFrame:
    """The responses of a batch that no other batch has recorded in ``ids_dir``; records them for this one.

    Copies within the batch are kept. A response without a request time
    counts as requested on 1970-01-01.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("requested_at"), F.lit("1970-01-01").cast("date"))
    ids = batch.select("response_id", day.alias("day"), F.lit(batch_id).cast("long").alias("batch")).distinct()
    (
        ids.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(ids_dir)
    )
    recorded = spark.read.schema(_IDS_SCHEMA).parquet(ids_dir)
    days = [r.day for r in ids.select("day").distinct().collect()]  # one small row per day in the batch
    earlier = recorded.where(F.col("day").isin(days) & (F.col("batch") < batch_id)).select("response_id")
    return batch.join(broadcast_if_small(earlier), "response_id", "left_anti")


def land_batch(batch: DataFrame, batch_id: int, bronze_dir: str, rejects_dir: str) -> None:
    """Check one batch of responses once; land accepted items and write rejects."""
    checked = checked_items(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = accepted_of_checked(checked).select(record_line(("response_id", "item_pos")).alias("value"))
        lines.write.mode("overwrite").text(f"{bronze_dir}/batch={batch_id}")
        rejects_of_checked(checked).write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")
    finally:
        checked.unpersist()


def start_response_stream(
    spark: SparkSession,
    responses_dir: str,
    bronze_dir: str,
    rejects_dir: str,
    ids_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing accepted items (and recording rejects) as responses are saved.

    ``ids_dir`` keeps the ids of landed responses and must outlive restarts, like ``checkpoint_dir``.
    """
    configure(spark)
    responses = saved_responses(spark, responses_dir, files_per_batch).where(F.col("status") == 200)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_batch(not_landed_before(batch, batch_id, ids_dir), batch_id, bronze_dir, rejects_dir)

    writer = responses.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Items landed by the response stream: response_id, item_pos and the Bronze fields."""
    doc = parse_json(F.col("value"))
    return spark.read.text(bronze_dir).select(
        typed_long(field(doc, "$.response_id")).alias("response_id"),
        typed_long(field(doc, "$.item_pos")).cast("int").alias("item_pos"),
        typed_long(field(doc, "$.location_id")).alias("location_id"),
        typed_long(field(doc, "$.sensor_id")).alias("sensor_id"),
        typed_double(field(doc, "$.measurement_value")).alias("measurement_value"),
        strict_string(field(doc, "$.utc_timestamp")).alias("utc_timestamp"),
        typed_double(field(doc, "$.latitude")).alias("latitude"),
        typed_double(field(doc, "$.longitude")).alias("longitude"),
    )
